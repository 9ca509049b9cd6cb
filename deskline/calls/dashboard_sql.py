"""DuckDB SQL queries for the dashboard's call metrics."""

from deskline.calls.reports_sql import INBOUND_CALLS, OUTBOUND_CALLS, REPORTED_CALLS

INBOUND_DAILY_KPIS = f"""
SELECT call_at::DATE AS call_day,
       count(*) AS offered,
       count(*) FILTER (flag = 'R') AS answered,
       count(*) FILTER (flag = 'A') AS abandoned,
       count(*) FILTER (flag = 'R' AND ring <= 20) / count(*) AS service_level,
       avg(ring) FILTER (flag = 'R') AS mean_ring_seconds,
       avg(talk) FILTER (flag = 'R') AS mean_talk_seconds
FROM ({INBOUND_CALLS})
GROUP BY ALL
"""

SWITCHBOARD_SPLIT = f"""
SELECT call_at::DATE AS call_day,
       CASE originalcalledpartynumber WHEN '30990' THEN 'CENTRAL P_EDU' WHEN '20001' THEN 'CENTRAL GENERAL'
            ELSE '' END AS switchboard,
       count(*) FILTER (flag = 'R') AS answered,
       count(*) FILTER (flag = 'A') AS abandoned
FROM ({INBOUND_CALLS})
GROUP BY ALL
"""

AGENT_SCORECARD = f"""
SELECT *, rank() OVER (PARTITION BY call_day ORDER BY answered_in + made_out DESC)::INT AS day_rank
FROM (
    SELECT call_at::DATE AS call_day, anexo, nombre_de_agente AS nombre_empleado,
           count(*) FILTER (kind = 'inbound' AND flag = 'R') AS answered_in,
           count(*) FILTER (kind = 'inbound' AND flag = 'A') AS missed_in,
           count(*) FILTER (kind = 'outbound') AS made_out,
           sum(coalesce(talk, 0))::BIGINT AS talk_seconds
    FROM ({REPORTED_CALLS})
    WHERE kind != 'ivr'
    GROUP BY ALL
)
"""

HOURLY_HEATMAP = f"""
WITH cells AS (
    SELECT report, (n // 24 + 1)::INT AS weekday, (n % 24)::INT AS hour_of_day
    FROM (SELECT range AS n, unnest(['ivr', 'inbound', 'outbound']) AS report FROM range(168))
), counted AS (
    SELECT report, weekday, hour_of_day, count(flag) AS calls, count(*) FILTER (flag = 'A') AS abandoned
    FROM cells
    LEFT JOIN ({REPORTED_CALLS}) ON kind = report AND isodow(call_at) = weekday AND hour(call_at) = hour_of_day
    GROUP BY ALL
)
SELECT *, calls / nullif(sum(calls) OVER (PARTITION BY report), 0) AS "share" FROM counted
"""

DESTINATION_ROLLUP = f"""
SELECT (3 - grouping(call_month) - grouping(destination) - grouping(anexo))::INT AS depth,
       call_month, destination, anexo,
       count(*) AS calls,
       sum(coalesce(talk, 0))::BIGINT AS talk_seconds,
       sum((coalesce(talk, 0) + 59) // 60)::BIGINT AS started_minutes
FROM (SELECT *, strftime(call_at, '%Y-%m') AS call_month FROM ({OUTBOUND_CALLS}))
GROUP BY ROLLUP (call_month, destination, anexo)
HAVING count(*) > 0
"""

CHANNEL_DEMAND = f"""
WITH days AS (
    SELECT happened::DATE AS report_day,
           count(*) FILTER (kind = 'ticket') AS n_tickets,
           count(*) FILTER (kind = 'ivr') AS n_ivr,
           count(*) FILTER (kind = 'inbound') AS n_inbound,
           count(*) FILTER (kind = 'outbound') AS n_outbound
    FROM (
        SELECT kind, call_at AS happened FROM ({REPORTED_CALLS})
        UNION ALL
        SELECT 'ticket', opendate FROM tickets
        WHERE is_deleted = 0 AND status BETWEEN 1 AND 6 AND opendate IS NOT NULL
    )
    GROUP BY ALL
)
SELECT *, (sum(n_tickets) OVER last_week)::BIGINT AS tickets_7d,
       (sum(n_inbound) OVER last_week)::BIGINT AS inbound_7d
FROM days
WINDOW last_week AS (ORDER BY report_day RANGE INTERVAL 6 DAYS PRECEDING)
"""
