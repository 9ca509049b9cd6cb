"""DuckDB SQL for the row and column counts of the daily run's reports and the standard SQL reports."""

from deskline.calls.reports_sql import INBOUND_CALLS, IVR_CALLS, OUTBOUND_CALLS
from deskline.tickets.report_sql import AS_OF, DAILY_REPORT

_CURRENT_YEAR_FILTER = f"starts_with(source_file, year({AS_OF}) || '/')"

DAILY_RUN_SIZES = f"""
SELECT 'TICKETS' AS report, {AS_OF} AS as_of, count(*) AS n_rows, 12 AS n_columns FROM ({DAILY_REPORT})
UNION ALL SELECT 'LLAM ENTRANTES', {AS_OF}, count(*), 11 FROM ({INBOUND_CALLS}) WHERE {_CURRENT_YEAR_FILTER}
UNION ALL SELECT 'LLAM SALIENTES', {AS_OF}, count(*), 10 FROM ({OUTBOUND_CALLS}) WHERE {_CURRENT_YEAR_FILTER}
UNION ALL SELECT 'IVR', {AS_OF}, count(*), 9 FROM ({IVR_CALLS}) WHERE {_CURRENT_YEAR_FILTER}
"""

STANDARD_REPORT_SIZES = f"""
SELECT 'opened' AS report, count(*) AS n_rows, 3 AS n_columns
FROM tickets WHERE is_deleted = 0 AND opendate::DATE = {AS_OF} - 1
UNION ALL
SELECT 'backlog', count(DISTINCT status), 2 FROM tickets WHERE is_deleted = 0 AND status BETWEEN 1 AND 5
UNION ALL
SELECT 'effort', count(DISTINCT users_id), 2 FROM ticket_tasks
"""
