"""DuckDB SQL for status periods, and for time in status up to the default run date."""

from deskline.tickets.report_sql import AS_OF, TICKETS_WITH_CLASS


def _status_periods_query(condition: str) -> str:
    return f"""
    SELECT tickets_id, row_number() OVER logged AS period_no, new_status AS status, changed_at AS valid_from,
           lead(changed_at) OVER logged AS valid_to, lead(new_status) OVER logged AS next_status
    FROM (SELECT * FROM ticket_status_changes
          WHERE {condition}
          QUALIFY new_status IS DISTINCT FROM lag(new_status) OVER (PARTITION BY tickets_id ORDER BY changed_at, id))
    WINDOW logged AS (PARTITION BY tickets_id ORDER BY changed_at, id)
    """


STATUS_PERIODS = f"SELECT * EXCLUDE (next_status) FROM ({_status_periods_query('changed_at IS NOT NULL')})"

TIME_IN_STATUS = f"""
WITH stays AS (
    SELECT categoria, p.status, tickets_id, valid_to IS NOT NULL AS ended,
           (epoch_us(coalesce(valid_to, {AS_OF})) - epoch_us(valid_from)) / 3600e6 AS took,
           p.status IN (5, 6) AND next_status IN (1, 2, 3, 4) AS reopened,
           row_number() OVER (PARTITION BY categoria, p.status, ended ORDER BY took) AS place,
           count(*) OVER (PARTITION BY categoria, p.status, ended) AS n
    FROM ({_status_periods_query(f"changed_at < {AS_OF}")}) p
    JOIN ({TICKETS_WITH_CLASS}) t ON t.id = p.tickets_id
)
SELECT categoria, status, count(DISTINCT tickets_id) AS n_tickets, count(*) AS n_stays,
       count(*) FILTER (NOT ended) AS n_ongoing, sum(took) AS total_hours, avg(took) FILTER (ended) AS mean_hours,
       min(took) FILTER (ended AND place * 100 >= n * 90) AS p90_hours, count(*) FILTER (reopened) AS n_reopenings,
       count(DISTINCT tickets_id) FILTER (reopened) / n_tickets AS reopened_share
FROM stays
GROUP BY categoria, status
"""
