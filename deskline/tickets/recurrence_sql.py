"""DuckDB SQL for resubmitted tickets and repeat faults."""

from deskline.tickets.report_sql import VALID_TICKETS, FIRST_REQUESTERS

RESUBMISSIONS = rf"""
WITH sent AS (
    SELECT id, opendate, users_id,
           if(users_id = 0, lower(trim(alternative_email, ' ')), 'account') AS email,
           trim(regexp_replace(lower(name), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS title
    FROM ({VALID_TICKETS}) JOIN ({FIRST_REQUESTERS}) ON tickets_id = id
    WHERE opendate IS NOT NULL AND email != '' AND title != ''
), paired AS (
    SELECT id, lag(id) OVER same AS previous_id, epoch_us(opendate) - epoch_us(lag(opendate) OVER same) AS gap
    FROM sent
    WINDOW same AS (PARTITION BY users_id, email, title ORDER BY opendate, id)
)
SELECT id, previous_id, gap // 1000000 AS gap_seconds FROM paired WHERE gap <= 172800000000
"""

REPEAT_FAULTS = f"""
WITH faults AS (
    SELECT DISTINCT itemtype, items_id, tickets_id, opendate
    FROM ticket_items JOIN ({VALID_TICKETS}) t ON t.id = tickets_id
    WHERE itemtype IS NOT NULL AND opendate IS NOT NULL
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY itemtype, items_id ORDER BY opendate
                             RANGE INTERVAL 720 HOURS PRECEDING) AS run
    FROM faults
)
SELECT itemtype, items_id, count(*) AS n_tickets, max(run) AS worst_run,
       min(opendate) AS first_opened, max(opendate) AS last_opened
FROM runs
GROUP BY ALL
HAVING worst_run >= 3
"""
