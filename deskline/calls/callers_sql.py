"""DuckDB reference queries for the caller behaviour analytics."""

from deskline.calls.reports_sql import INBOUND_CALLS, IVR_CALLS, REPORTED_CALLS
from deskline.tickets.report_sql import AS_OF

TOP_CALLERS = f"""
SELECT call_month,
       row_number() OVER (PARTITION BY call_month ORDER BY calls DESC, num_origen)::INT AS place,
       num_origen, calls, active_days,
       calls / sum(calls) OVER (PARTITION BY call_month) AS "share"
FROM (
    SELECT strftime(call_at, '%Y-%m') AS call_month, callingpartynumber AS num_origen,
           count(*) AS calls, count(DISTINCT fecha)::INT AS active_days
    FROM ({IVR_CALLS})
    GROUP BY ALL
)
QUALIFY place <= 20
"""

CALLBACKS = f"""
WITH calls AS MATERIALIZED (SELECT kind, flag, numero, call_at FROM ({REPORTED_CALLS}) WHERE kind != 'ivr'),
followed AS (
    SELECT missed.numero, missed.call_at AS missed_at,
           min(later.call_at) FILTER (later.kind = 'outbound') AS called_back_at,
           min(later.call_at) FILTER (later.kind = 'inbound') AS got_through_at
    FROM (SELECT * FROM calls WHERE flag = 'A') missed
    LEFT JOIN (SELECT * FROM calls WHERE flag = 'R') later
           ON later.numero = missed.numero
          AND later.call_at > missed.call_at AND later.call_at <= missed.call_at + INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT *,
       CASE WHEN called_back_at IS NULL AND got_through_at IS NULL THEN 'lost'
            WHEN got_through_at IS NULL OR called_back_at <= got_through_at THEN 'called_back'
            ELSE 'got_through' END AS outcome
FROM followed
"""

FIRST_CALL_RESOLUTION = f"""
WITH calls AS MATERIALIZED (
    SELECT callingpartynumber AS numero, min(call_at) AS started, bool_or(flag = 'R') AS picked_up
    FROM ({INBOUND_CALLS})
    WHERE regexp_matches(numero, '[0-9]') AND call_at < {AS_OF}
    GROUP BY numero, globalcallid_clusterid, globalcallid_callmanagerid, globalcallid_callid,
             if((globalcallid_clusterid || globalcallid_callmanagerid || globalcallid_callid) IS NULL, call_at, NULL)
), followed AS (
    SELECT started, started + INTERVAL 24 HOURS < {AS_OF} AS decided,
           EXISTS (FROM calls later WHERE later.numero = this.numero AND later.started > this.started
                                      AND later.started <= this.started + INTERVAL 24 HOURS) AS again
    FROM calls this
    WHERE picked_up
)
SELECT started::DATE AS call_day, count(*) AS answered, count(*) FILTER (decided AND again) AS rang_again,
       count(*) FILTER (NOT decided) AS pending, avg((NOT again)::INT) FILTER (decided) AS resolved_share
FROM followed
GROUP BY ALL
"""

PATIENCE_CURVE = f"""
SELECT *, product(1 - n_gave_up / n_waiting) OVER (ORDER BY wait_seconds) AS still_waiting
FROM (
    SELECT ring AS wait_seconds,
           (sum(count(*)) OVER (ORDER BY ring DESC))::BIGINT AS n_waiting,
           count(*) FILTER (flag = 'A') AS n_gave_up
    FROM ({INBOUND_CALLS})
    WHERE ring IS NOT NULL
    GROUP BY ring
)
"""

CALLER_PROFILES = f"""
SELECT callingpartynumber AS numero,
       count(*) AS calls,
       avg((flag = 'A')::INT) AS abandoned_share,
       coalesce(avg(talk) FILTER (flag = 'R'), 0) AS mean_talk_seconds
FROM ({INBOUND_CALLS})
GROUP BY ALL
"""
