"""DuckDB SQL for the service metrics as of the default run date."""

from deskline.tickets.report_sql import AS_OF, TICKETS_WITH_CLASS, VALID_TICKETS


def _elapsed_hours_query(end_col: str, tickets_query: str) -> str:
    return f"""
    WITH ranked AS (
        SELECT categoria, priority, (epoch_us({end_col}) - epoch_us(opendate)) / 3600e6 AS took,
               row_number() OVER (PARTITION BY categoria, priority ORDER BY took) AS place,
               count(*) OVER (PARTITION BY categoria, priority) AS n
        FROM ({tickets_query})
        WHERE {end_col} >= opendate
    )
    SELECT categoria, priority, count(*) AS n_tickets, avg(took) AS mean_hours,
           min(took) FILTER (place * 100 >= n * 50) AS p50_hours,
           min(took) FILTER (place * 100 >= n * 90) AS p90_hours
    FROM ranked
    GROUP BY ALL
    """


RESOLUTION_TIMES = _elapsed_hours_query(
    "closedate", f"SELECT * FROM ({TICKETS_WITH_CLASS}) WHERE status = 6"
)

_FIRST_TASK_DATE = "SELECT min(taskdate) FROM ticket_tasks WHERE tickets_id = t.id AND taskdate >= t.opendate"
RESPONSE_TIMES = _elapsed_hours_query(
    "started",
    f"SELECT *, ({_FIRST_TASK_DATE}) AS started FROM ({TICKETS_WITH_CLASS}) t",
)

SERVICE_LEVEL_COMPLIANCE = f"""
WITH due AS (
    SELECT l.kind, l.id AS level_id, strftime(opendate, '%Y-%m') AS open_month, closedate,
           opendate + to_hours(l.limit_hours) AS deadline
    FROM (SELECT *, unnest(['sla', 'ola']) AS wanted_kind, unnest([slas_id_ttr, olas_id_ttr]) AS wanted_id
          FROM ({VALID_TICKETS}))
    JOIN desk_lookups l ON l.kind = wanted_kind AND l.id = wanted_id
    WHERE opendate IS NOT NULL AND l.level_type = 0 AND l.limit_hours IS NOT NULL
)
SELECT kind, level_id, open_month,
       count(*) FILTER (closedate <= deadline) AS n_met,
       count(*) FILTER (coalesce(closedate, {AS_OF}) > deadline) AS n_breached,
       count(*) FILTER (closedate IS NULL AND deadline >= {AS_OF}) AS n_pending,
       n_met / nullif(n_met + n_breached, 0) AS compliance
FROM due
GROUP BY kind, level_id, open_month
"""

TECHNICIAN_WORKLOAD = f"""
WITH assigned AS (
    SELECT users_id, date_trunc('week', opendate)::DATE AS week_start, count(DISTINCT t.id) AS n_assigned
    FROM ticket_users JOIN ({VALID_TICKETS}) t ON t.id = tickets_id
    WHERE actor_type = 2
    GROUP BY ALL
), worked AS (
    SELECT users_id, date_trunc('week', taskdate)::DATE AS week_start,
           count(*) AS n_tasks, sum(actiontime)::BIGINT AS task_seconds
    FROM ticket_tasks JOIN ({VALID_TICKETS}) t ON t.id = tickets_id
    GROUP BY ALL
)
SELECT users_id, week_start, trim(firstname || ' ' || realname, ' ') AS technician,
       coalesce(n_assigned, 0) AS n_assigned, coalesce(n_tasks, 0) AS n_tasks,
       coalesce(task_seconds, 0) AS task_seconds
FROM (FROM assigned FULL JOIN worked USING (users_id, week_start))
LEFT JOIN desk_users ON id = users_id
WHERE users_id != 0 AND week_start IS NOT NULL
"""

SATISFACTION_SUMMARY = f"""
SELECT categoria, requesttypes_id, count(*) AS n_surveyed, count(score) AS n_scored, avg(score) AS mean_score,
       count(*) FILTER (score IN (4, 5)) / nullif(count(score), 0) AS satisfied_share
FROM ({TICKETS_WITH_CLASS})
JOIN (
    SELECT tickets_id,
           first(satisfaction ORDER BY date_answered DESC, id DESC)
               FILTER (date_answered IS NOT NULL AND satisfaction BETWEEN 0 AND 5) AS score
    FROM ticket_surveys
    GROUP BY ALL
) ON tickets_id = id
GROUP BY ALL
"""
