"""DuckDB reference queries for the capacity metrics. Intervals are expanded to one row per second."""

from deskline.calls.reports_sql import (
    CLEAN_RECORDS,
    INBOUND_CALLS,
    IVR_CALLS,
    local_time,
)

PEAK_CONCURRENCY = f"""
WITH legs AS (
    SELECT DISTINCT pkid, orig, disc FROM ({CLEAN_RECORDS}) WHERE orig > 0 AND disc - orig BETWEEN 1 AND 86399
), per_second AS (
    SELECT {local_time("tick")} AS moment, count(*) AS active
    FROM (SELECT unnest(range(orig, disc)) AS tick FROM legs)
    GROUP BY ALL
)
SELECT date_trunc('hour', moment) AS hour_start,
       max(active) AS peak,
       first(moment ORDER BY active DESC, moment) AS peak_at,
       sum(active)::BIGINT AS leg_seconds
FROM per_second
GROUP BY ALL
"""

BUSY_TIME = f"""
WITH talks AS (
    SELECT unnest([origdevicename, destdevicename]) AS device, conn, disc
    FROM ({CLEAN_RECORDS})
    WHERE conn > 0 AND disc - conn BETWEEN 1 AND 86399
), busy AS (
    SELECT DISTINCT device, unnest(range(conn, disc)) AS tick
    FROM talks
    WHERE device IN (SELECT nombre_jabber FROM agent_roster)
), numbered AS (
    SELECT device, {local_time("tick")}::DATE AS call_day,
           tick - row_number() OVER (PARTITION BY device ORDER BY tick) AS stretch
    FROM busy
)
SELECT device, call_day, sum(n)::BIGINT AS busy_seconds, count(*) AS n_stretches, max(n) AS longest_seconds
FROM (SELECT device, call_day, stretch, count(*) AS n FROM numbered GROUP BY ALL)
GROUP BY ALL
"""

VOLUME_SPIKES = f"""
WITH hourly AS (SELECT date_trunc('hour', call_at) AS hour_start, count(*) AS calls FROM ({IVR_CALLS}) GROUP BY ALL),
earlier AS (SELECT hour_start + to_days(unnest([7, 14, 21, 28])) AS hour_start, calls AS calls_then FROM hourly)
SELECT hour_start, calls, avg(calls_then) AS baseline,
       coalesce(calls - baseline > 3 * sqrt(baseline), false) AS is_spike
FROM hourly LEFT JOIN earlier USING (hour_start)
GROUP BY hour_start, calls
"""

STAFFING = f"""
WITH RECURSIVE calls AS MATERIALIZED (SELECT call_at, flag, talk FROM ({INBOUND_CALLS})),
hourly AS (
    SELECT date_trunc('hour', call_at) AS hour_start, count(*) AS offered,
           (SELECT avg(talk) FROM calls WHERE flag = 'R') AS handling
    FROM calls
    GROUP BY hour_start
), tried AS (
    SELECT hour_start, offered, handling, offered * handling / 3600 AS erlangs,
           0::BIGINT AS agents, 1::DOUBLE AS blocking, 0::DOUBLE AS service_level
    FROM hourly
    WHERE handling IS NOT NULL
    UNION ALL
    SELECT hour_start, offered, handling, erlangs, n, b,
           if(n > erlangs, 1 - b / (1 - erlangs / n * (1 - b)) * exp(-(n - erlangs) * 20 / handling), 0)
    FROM (
        SELECT *, agents + 1 AS n, erlangs * blocking / (agents + 1 + erlangs * blocking) AS b
        FROM tried
        WHERE service_level < 0.8
    )
)
SELECT hour_start, offered, erlangs, agents, service_level FROM tried WHERE service_level >= 0.8
"""
