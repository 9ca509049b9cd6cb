"""DuckDB reference queries for the call record and roster data quality checks."""

from deskline.calls.reports_sql import (
    ALLOWED_EXTENSIONS,
    CLEAN_RECORDS,
    LEGS,
    VALID_EPOCHS,
    local_time,
)

_UNUSABLE_RECORDS = f"""
SELECT source_file, CASE WHEN cdrrecordtype = 'INTEGER' THEN 'type_row' ELSE 'bad_epoch' END AS reason
FROM call_records
WHERE cdrrecordtype = 'INTEGER' OR NOT {VALID_EPOCHS}
"""

FAULT_COUNTS = f"""
SELECT source_file, reason AS fault, count(*) AS n_records
FROM (
    {_UNUSABLE_RECORDS}
    UNION ALL
    SELECT source_file, unnest([
        CASE WHEN orig = 0 THEN 'no_origination' END,
        CASE WHEN disc = 0 THEN 'no_disconnect' END,
        CASE WHEN conn > 0 AND conn < orig THEN 'connect_before_origination' END,
        CASE WHEN disc > 0 AND disc < conn THEN 'disconnect_before_connect' END,
        CASE WHEN conn > 0 AND disc >= conn + 86400 THEN 'day_long' END,
        CASE WHEN coalesce(callingpartynumber, '') = '' THEN 'no_caller' END])
    FROM ({CLEAN_RECORDS})
)
WHERE reason IS NOT NULL
GROUP BY ALL
"""

RECONCILIATION = f"""
WITH devices AS (SELECT nombre_jabber FROM agent_roster),
judged AS (
    SELECT reason AS ivr, reason AS outbound, reason AS inbound FROM ({_UNUSABLE_RECORDS})
    UNION ALL
    SELECT
        CASE WHEN contains(destdevicename, 'P_EDU') IS NOT TRUE THEN 'other_device'
             WHEN coalesce(length(callingpartynumber), 0) < 7 THEN 'short_number'
             ELSE 'kept' END,
        CASE WHEN (origdevicename IN (FROM devices)) IS NOT TRUE THEN 'other_device'
             WHEN conn = 0 OR (disc - conn BETWEEN 0 AND 43286399 AND (disc - conn) % 86400 = 0)
                  THEN 'unanswered'
             WHEN coalesce(length(finalcalledpartynumber), 0) < 7 THEN 'short_number'
             ELSE 'kept' END,
        CASE WHEN (destdevicename IN (FROM devices)) IS NOT TRUE THEN 'other_device'
             WHEN (destdevicename IN (SELECT nombre_jabber FROM agent_roster WHERE anexo IS NOT NULL))
                  IS NOT TRUE THEN 'no_extension'
             WHEN (originalcalledpartynumber IN ({ALLOWED_EXTENSIONS})
                   AND finalcalledpartynumber IN ({ALLOWED_EXTENSIONS})) IS NOT TRUE THEN 'not_allowed'
             WHEN coalesce(length(callingpartynumber), 0) < 7 THEN 'short_number'
             ELSE 'kept' END
    FROM ({CLEAN_RECORDS})
)
SELECT report, outcome, count(*) AS n_records
FROM (SELECT unnest(['ivr', 'outbound', 'inbound']) AS report, unnest([ivr, outbound, inbound]) AS outcome
      FROM judged)
GROUP BY ALL
"""

ROSTER_FINDINGS = """
WITH used AS (
    SELECT unnest(list_distinct([origdevicename, destdevicename])) AS device
    FROM call_records
    WHERE cdrrecordtype IS DISTINCT FROM 'INTEGER'
), findings AS (
    SELECT 'device_repeated' AS finding, nombre_jabber AS subject, count(*) AS n
    FROM agent_roster GROUP BY ALL HAVING count(*) > 1
    UNION ALL
    SELECT 'no_extension', nombre_jabber, count(*) FROM agent_roster WHERE anexo IS NULL GROUP BY ALL
    UNION ALL
    SELECT 'extension_shared', anexo, count(DISTINCT nombre_jabber) AS n
    FROM agent_roster GROUP BY ALL HAVING n > 1
    UNION ALL
    SELECT DISTINCT 'device_unused', nombre_jabber, 0 FROM agent_roster ANTI JOIN used ON device = nombre_jabber
    UNION ALL
    SELECT 'device_unlisted', device, count(*)
    FROM used ANTI JOIN agent_roster ON device = nombre_jabber
    WHERE starts_with(device, 'CSF')
    GROUP BY ALL
)
SELECT * FROM findings WHERE subject IS NOT NULL
"""

UNLISTED_NUMBERS = f"""
SELECT extension, count(*) AS n_records, count(DISTINCT fecha) AS n_days, max(call_at)::DATE AS last_day
FROM (
    SELECT unnest(list_distinct([originalcalledpartynumber, finalcalledpartynumber])) AS extension, *
    FROM ({LEGS}) SEMI JOIN agent_roster ON nombre_jabber = destdevicename
    WHERE length(callingpartynumber) >= 7
)
WHERE extension NOT IN ({ALLOWED_EXTENSIONS})
GROUP BY ALL
"""

FILE_GAPS = """
WITH files AS (
    SELECT DISTINCT split_part(name, '_', 2) AS site, split_part(name, '_', 3) AS node,
           try_cast(split_part(name, '_', 5) AS BIGINT) AS present
    FROM (SELECT split_part(source_file, '/', -1) AS name FROM call_records)
    WHERE regexp_full_match(name, 'cdr(_[^_]+){3}_[0-9]{1,18}')
)
SELECT site, node, present + 1 AS first_missing, resumed - 1 AS last_missing, resumed - present - 1 AS n_missing
FROM (SELECT *, lead(present) OVER (PARTITION BY site, node ORDER BY present) AS resumed FROM files)
WHERE resumed > present + 1
"""

LATE_ARRIVALS = f"""
WITH filed AS (
    SELECT {local_time("orig")}::DATE AS call_day,
           try_strptime(left(source_file, 10), '%Y/%m/%d')::DATE AS folder_day
    FROM ({CLEAN_RECORDS})
    WHERE orig > 0 AND regexp_matches(source_file, '^[0-9]{{4}}/[0-9][0-9]/[0-9][0-9]/')
), counted AS (
    SELECT call_day, (folder_day - call_day)::INT AS days_late, count(*) AS n_records
    FROM filed
    WHERE folder_day IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(n_records) OVER (PARTITION BY call_day ORDER BY days_late)
          / sum(n_records) OVER (PARTITION BY call_day) AS share_arrived
FROM counted
"""
