"""DuckDB SQL queries for call journeys, the IVR menu funnel and transfers."""

from deskline.calls.reports_sql import CLEAN_RECORDS, local_time

JOURNEYS = f"""
WITH legs AS (
    SELECT DISTINCT globalcallid_clusterid AS cluster_id, globalcallid_callmanagerid AS manager_id,
           globalcallid_callid AS call_id, orig, conn, disc, coalesce(destdevicename, '?') AS device
    FROM ({CLEAN_RECORDS})
    WHERE cluster_id IS NOT NULL AND manager_id IS NOT NULL AND call_id IS NOT NULL
)
SELECT cluster_id, manager_id, call_id,
       count(*) AS n_legs,
       string_agg(device, '>' ORDER BY orig, device) AS route,
       bool_or(contains(device, 'P_EDU')) AS via_menu,
       count(*) FILTER (is_agent) AS agent_legs,
       min(conn) FILTER (is_agent AND conn > 0) - min(orig) FILTER (orig > 0) AS seconds_to_agent
FROM (SELECT *, device IN (SELECT nombre_jabber FROM agent_roster) AS is_agent FROM legs)
GROUP BY ALL
"""

MENU_FUNNEL = f"""
WITH legs AS (
    SELECT *, [globalcallid_clusterid, globalcallid_callmanagerid, globalcallid_callid] AS call_key
    FROM ({CLEAN_RECORDS})
    WHERE list_count(call_key) = 3
), agent_legs AS (
    SELECT call_key, conn FROM legs SEMI JOIN agent_roster ON nombre_jabber = destdevicename
), calls AS (
    SELECT {local_time("min(orig)")}::DATE AS call_day,
           call_key IN (SELECT call_key FROM agent_legs) AS offered,
           call_key IN (SELECT call_key FROM agent_legs WHERE conn > 0) AS picked_up
    FROM legs
    WHERE contains(destdevicename, 'P_EDU') AND orig > 0
    GROUP BY call_key
)
SELECT call_day, count(*) AS calls, count(*) FILTER (NOT offered) AS ended_in_menu,
       count(*) FILTER (offered AND NOT picked_up) AS unanswered, count(*) FILTER (picked_up) AS answered
FROM calls
GROUP BY ALL
"""

TRANSFERS = f"""
SELECT lastredirectdn AS src, finalcalledpartynumber AS dst, count(*) AS weight
FROM ({CLEAN_RECORDS})
WHERE length(src) BETWEEN 1 AND 6 AND length(dst) BETWEEN 1 AND 6 AND src != dst
GROUP BY ALL
"""
