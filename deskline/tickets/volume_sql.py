"""DuckDB SQL equivalents of the ticket volume reports for the default run date."""

from deskline.tickets.report_sql import AS_OF, TICKETS_WITH_CLASS, VALID_TICKETS

VOLUME_CUBE = f"""
SELECT grouping(open_month, categoria, fuente, status)::INT AS summed,
       open_month, categoria, fuente, status, count(*) AS n_tickets
FROM (
    SELECT strftime(opendate, '%Y-%m') AS open_month, categoria, l.name AS fuente, status
    FROM ({TICKETS_WITH_CLASS}) t
    LEFT JOIN desk_lookups l ON l.kind = 'requesttype' AND l.id = t.requesttypes_id
)
GROUP BY CUBE (open_month, categoria, fuente, status)
HAVING count(*) > 0
"""

DAILY_BACKLOG = f"""
WITH spans AS (
    SELECT categoria, opendate::DATE AS opened,
           CASE WHEN closedate IS NOT NULL THEN greatest(opendate, closedate)::DATE END AS closed
    FROM ({TICKETS_WITH_CLASS})
    WHERE opendate < {AS_OF}
), days AS (
    SELECT *, unnest(range((SELECT min(opened) FROM spans), {AS_OF}, INTERVAL 1 DAY))::DATE AS report_day
    FROM spans
)
SELECT report_day, categoria,
       count(*) FILTER (opened = report_day) AS n_opened,
       count(*) FILTER (closed = report_day) AS n_closed,
       count(*) FILTER (opened <= report_day AND (closed IS NULL OR closed > report_day)) AS backlog
FROM days
GROUP BY ALL
"""

BACKLOG_AGING = f"""
SELECT categoria,
       CASE WHEN age >= 30 THEN '30+' WHEN age >= 15 THEN '15-29' WHEN age >= 8 THEN '8-14' ELSE '1-7' END
           AS age_band,
       count(*) AS n_tickets,
       count(*) FILTER (unassigned) AS n_unassigned,
       count(*) FILTER (idle) AS n_idle,
       first(id ORDER BY opendate, id) AS oldest_id
FROM (
    SELECT *, {AS_OF} - opendate::DATE AS age,
           id NOT IN (SELECT tickets_id FROM ticket_users WHERE actor_type = 2) AS unassigned,
           id NOT IN (SELECT tickets_id FROM ticket_tasks WHERE taskdate >= {AS_OF} - 7) AS idle
    FROM ({TICKETS_WITH_CLASS})
    WHERE status <= 4 AND opendate < {AS_OF}
)
GROUP BY ALL
"""

LOCATION_ROLLUP = f"""
WITH located AS (
    SELECT t.id, t.status,
           coalesce([trim(s, ' ') FOR s IN string_split(l.completename, '>') IF trim(s, ' ') != ''], []) AS parts
    FROM ({VALID_TICKETS}) t
    LEFT JOIN desk_locations l ON l.id = t.locations_id
), placed AS (
    SELECT id, status, coalesce(array_to_string(parts[1:depth], ' > '), '') AS place, depth::INT AS depth
    FROM (SELECT *, unnest(generate_series(least(len(parts), 1), len(parts))) AS depth FROM located)
)
SELECT place, depth,
       count(DISTINCT p.id) AS n_tickets,
       count(DISTINCT p.id) FILTER (status <= 4) AS n_unsolved,
       count(DISTINCT a.users_id) AS n_requesters
FROM placed p
LEFT JOIN ticket_users a ON a.tickets_id = p.id AND a.actor_type = 1 AND a.users_id != 0
GROUP BY ALL
"""
