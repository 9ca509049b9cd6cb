"""DuckDB SQL queries for the enriched table and the three call reports."""

VALID_EPOCHS = """coalesce(
    regexp_full_match(datetimeorigination, '[0-9]{1,10}')
    AND regexp_full_match(datetimeconnect, '[0-9]{1,10}')
    AND regexp_full_match(datetimedisconnect, '[0-9]{1,10}'), false)"""

CLEAN_RECORDS = f"""
SELECT *,
       try_cast(datetimeorigination AS BIGINT) AS orig,
       try_cast(datetimeconnect AS BIGINT) AS conn,
       try_cast(datetimedisconnect AS BIGINT) AS disc
FROM call_records
WHERE cdrrecordtype IS DISTINCT FROM 'INTEGER' AND {VALID_EPOCHS}
"""


def local_time(epoch: str) -> str:
    return f"make_timestamp((({epoch}) - 18000) * 1000000)"


def _format_time(seconds: str) -> str:
    return f"strftime(make_timestamp(({seconds}) * 1000000), '%H:%M:%S')"


def _valid_duration(duration: str) -> str:
    return f"CASE WHEN {duration} BETWEEN 0 AND 43286399 THEN ({duration}) % 86400 END"


TRACED_ENRICHED_CALLS = f"""
WITH timed AS (
    SELECT *,
           {local_time("orig")} AS originated,
           {local_time("if(conn = 0, disc, conn)")} AS connected,
           {local_time("nullif(disc, 0)")} AS disconnected,
           if(conn = 0, 0, disc - conn) AS talk,
           if(conn = 0, disc, conn) - orig AS ring
    FROM ({CLEAN_RECORDS})
)
SELECT source_file, pkid, origdevicename, destdevicename, callingpartynumber,
       orig AS datetimeorigination, conn AS datetimeconnect, disc AS datetimedisconnect,
       originalcalledpartynumber, lastredirectdn, originalcalledpartypattern,
       lastredirectingpartypattern, finalcalledpartynumber,
       originated::DATE AS datetimeorigination_date,
       strftime(originated, '%H:%M:%S') AS datetimeorigination_hour,
       connected::DATE AS datetimeconnect_date,
       strftime(connected, '%H:%M:%S') AS datetimeconnect_hour,
       disconnected::DATE AS datetimedisconnect_date,
       strftime(disconnected, '%H:%M:%S') AS datetimedisconnect_hour,
       talk AS disconnect_connect,
       floor(talk / 86400)::BIGINT AS disconnect_connect_days,
       {_format_time(_valid_duration("talk"))} AS disconnect_connect_time,
       {_valid_duration("talk")} AS disconnect_connect_seconds,
       ring AS dur_timbrado,
       floor(ring / 86400)::BIGINT AS dur_timbrado_days,
       {_format_time(_valid_duration("ring"))} AS dur_timbrado_time,
       {_valid_duration("ring")} AS dur_timbrado_seconds,
       originalcalledpartynumberpartition, callingpartynumberpartition,
       finalcalledpartynumberpartition, lastredirectdnpartition, duration
FROM timed
"""

ENRICHED_CALLS = f"SELECT * EXCLUDE (source_file, pkid) FROM ({TRACED_ENRICHED_CALLS})"

LEGS = f"""
SELECT *,
       if(conn = 0, disc, conn) AS t,
       {local_time("t")} AS call_at,
       strftime(call_at, '%d/%m/%Y') AS fecha,
       strftime(call_at, '%H:%M:%S') AS hora,
       {_valid_duration("disc - t")} AS talk,
       {_valid_duration("t - orig")} AS ring,
       CASE WHEN talk = 0 THEN 'A' ELSE 'R' END AS flag,
       CASE WHEN finalcalledpartynumberpartition IS NULL THEN 'CEL'
            WHEN contains(finalcalledpartynumberpartition, 'PTT_CELL_HQ') THEN 'CEL'
            WHEN contains(finalcalledpartynumberpartition, 'PTT_LDN_HQ') THEN 'DDN'
            WHEN contains(finalcalledpartynumberpartition, 'PTT_LOCAL') THEN 'LOC'
            ELSE 'NA' END AS destination
FROM ({CLEAN_RECORDS})
"""

ALLOWED_EXTENSIONS = """
SELECT anexo AS extension FROM agent_roster WHERE anexo IS NOT NULL
UNION SELECT unnest(['30890', '30990', '20001'])
"""

IVR_CALLS = f"""
SELECT * FROM ({LEGS}) WHERE contains(destdevicename, 'P_EDU') AND length(callingpartynumber) >= 7
"""

OUTBOUND_CALLS = f"""
SELECT * FROM ({LEGS}) JOIN agent_roster ON nombre_jabber = origdevicename
WHERE flag = 'R' AND length(finalcalledpartynumber) >= 7
"""

INBOUND_CALLS = f"""
SELECT * FROM ({LEGS}) JOIN agent_roster ON nombre_jabber = destdevicename
WHERE anexo IS NOT NULL AND length(callingpartynumber) >= 7
  AND originalcalledpartynumber IN ({ALLOWED_EXTENSIONS})
  AND finalcalledpartynumber IN ({ALLOWED_EXTENSIONS})
"""

IVR_REPORT = f"""
SELECT fecha, hora, callingpartynumber AS num_origen,
       ring AS durtimbrado_seg, {_format_time("ring")} AS durtimbrado, flag AS tipo_de_respuesta,
       talk AS duracionllamada_seg, {_format_time("talk")} AS duracionllamada, 'IVR' AS telf_died
FROM ({IVR_CALLS})
"""

OUTBOUND_REPORT = f"""
SELECT fecha, hora, anexo, nombre_de_agente AS nombre_empleado, finalcalledpartynumber AS numero,
       {_format_time("ring")} AS tiempo_timbrado, flag AS tipo_resp_llamada,
       {_format_time("talk")} AS duracion_real, talk AS duracion_llamada, destination AS "global"
FROM ({OUTBOUND_CALLS})
"""

INBOUND_REPORT = f"""
SELECT fecha, hora, anexo, nombre_de_agente AS nombre_empleado, callingpartynumber AS numero,
       {_format_time("talk")} AS duracion_real, talk AS duracion_llamada, destination AS "global",
       flag AS tipo_resp_llamada, {_format_time("ring")} AS tiempo_timbrado,
       if(flag = 'A', '', 'R') AS desv_de_desv_a
FROM ({INBOUND_CALLS})
"""

REPORTED_CALLS = f"""
SELECT 'inbound' AS kind, 'LLAM ENTRANTES' AS title, callingpartynumber AS numero, * FROM ({INBOUND_CALLS})
UNION ALL BY NAME
SELECT 'outbound' AS kind, 'LLAM SALIENTES' AS title, finalcalledpartynumber AS numero, *
FROM ({OUTBOUND_CALLS})
UNION ALL BY NAME
SELECT 'ivr' AS kind, 'IVR' AS title, callingpartynumber AS numero, * FROM ({IVR_CALLS})
"""

REPORT_BUNDLE = f"""
SELECT title AS report, fecha, hora, anexo, nombre_de_agente AS nombre_empleado, numero,
       flag AS tipo_resp_llamada, talk AS duracion_llamada, {_format_time("ring")} AS tiempo_timbrado
FROM ({REPORTED_CALLS})
"""
