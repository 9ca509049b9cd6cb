"""DuckDB SQL equivalents of the individual call report rules."""

from deskline.calls.reports_sql import (
    ALLOWED_EXTENSIONS,
    CLEAN_RECORDS,
    IVR_CALLS,
    LEGS,
    TRACED_ENRICHED_CALLS,
    local_time,
)
from deskline.tickets.report_sql import AS_OF


def _select_with_record_key(columns: str, subquery: str = TRACED_ENRICHED_CALLS) -> str:
    return f"SELECT source_file, pkid, {columns} FROM ({subquery})"


def _durations_query(suffix: str) -> str:
    return _select_with_record_key(
        f"disconnect_connect, disconnect_connect_{suffix}, dur_timbrado, dur_timbrado_{suffix}"
    )


CURRENT_YEAR_RECORDS = _select_with_record_key(
    "datetimeorigination",
    f"FROM call_records WHERE source_file LIKE year({AS_OF}) || '/%'",
)
USED_FIELDS = """
SELECT source_file, cdrrecordtype, globalcallid_callmanagerid, globalcallid_callid, datetimeorigination,
       callingpartynumber, originalcalledpartynumber, finalcalledpartynumber, datetimeconnect, datetimedisconnect,
       lastredirectdn, pkid, originalcalledpartynumberpartition, callingpartynumberpartition,
       finalcalledpartynumberpartition, lastredirectdnpartition, duration, origdevicename, destdevicename,
       globalcallid_clusterid, originalcalledpartypattern, lastredirectingpartypattern
FROM call_records
"""
DATA_RECORDS = _select_with_record_key(
    "cdrrecordtype", "FROM call_records WHERE cdrrecordtype IS DISTINCT FROM 'INTEGER'"
)
INTEGER_EPOCHS = _select_with_record_key(
    "datetimeorigination, datetimeconnect, datetimedisconnect"
)

LOCAL_TIMESTAMPS = _select_with_record_key(
    f"""{local_time("orig")} AS datetimeorigination, {local_time("conn")} AS datetimeconnect,
        {local_time("disc")} AS datetimedisconnect""",
    CLEAN_RECORDS,
)
REPORT_TIMESTAMPS = _select_with_record_key(
    "call_at, call_at::DATE AS call_day, hora AS time_of_day", LEGS
)
FORMATTED_DATES = _select_with_record_key(
    "call_at::DATE AS datetimeconnect_date, fecha", LEGS
)
ORIGINATION_TIMES = _select_with_record_key(
    "datetimeorigination, datetimeorigination_date, datetimeorigination_hour"
)
CONNECT_TIMES = _select_with_record_key(
    "datetimeconnect, datetimedisconnect, datetimeconnect_date, datetimeconnect_hour"
)
DISCONNECT_TIMES = _select_with_record_key(
    "datetimedisconnect, datetimedisconnect_date, datetimedisconnect_hour"
)
RAW_TALK_TIMES = _select_with_record_key(
    "datetimeconnect, datetimedisconnect, disconnect_connect"
)
RAW_RING_TIMES = _select_with_record_key(
    "datetimeorigination, datetimeconnect, datetimedisconnect, dur_timbrado"
)
DURATIONS_IN_DAYS = _durations_query("days")
DURATIONS_IN_SECONDS = _durations_query("seconds")
FORMATTED_DURATIONS = _durations_query("time")

MENU_LEGS = f"{_select_with_record_key('destdevicename')} WHERE contains(destdevicename, 'P_EDU')"
EXTERNAL_LEGS = f"{_select_with_record_key('callingpartynumber')} WHERE length(callingpartynumber) >= 7"
ANSWERED_LEGS = f"{_select_with_record_key('disconnect_connect_seconds')} WHERE disconnect_connect_seconds IS DISTINCT FROM 0"
AGENT_LEGS = f"{_select_with_record_key('destdevicename')} WHERE destdevicename IN (SELECT nombre_jabber FROM agent_roster)"
ROSTER_MATCHES = f"{_select_with_record_key('r.* EXCLUDE (observaciones)')} JOIN agent_roster r ON nombre_jabber = destdevicename"
MATCHES_WITH_EXTENSION = f"{ROSTER_MATCHES} WHERE anexo IS NOT NULL"
ALLOW_LIST_TRAFFIC = f"""
SELECT extension, count(source_file) AS n_legs
FROM ({ALLOWED_EXTENSIONS}) LEFT JOIN ({CLEAN_RECORDS}) ON originalcalledpartynumber = extension
GROUP BY ALL
"""
ALLOW_LISTED_LEGS = f"""
{_select_with_record_key("originalcalledpartynumber, finalcalledpartynumber")}
WHERE originalcalledpartynumber IN ({ALLOWED_EXTENSIONS}) AND finalcalledpartynumber IN ({ALLOWED_EXTENSIONS})
"""

ANSWER_FLAGS = _select_with_record_key(
    "talk AS disconnect_connect_seconds, flag AS tipo_resp", LEGS
)
DESTINATION_CLASSES = _select_with_record_key(
    'finalcalledpartynumberpartition, destination AS "global"', LEGS
)
DIVERSION_LABELS = _select_with_record_key(
    "originalcalledpartynumber, flag AS tipo_resp, replace(flag, 'A', '') AS desv", LEGS
)
TAGGED_MENU_CALLS = _select_with_record_key("'IVR' AS telf_died", IVR_CALLS)
LEGS_SORTED_BY_TIME = _select_with_record_key(
    "datetimeconnect_date, datetimeconnect_hour"
)
MENU_LAYOUT_LEGS = f"""
SELECT datetimeconnect_date AS fecha, datetimeconnect_hour AS hora, callingpartynumber AS num_origen,
       dur_timbrado_seconds AS durtimbrado_seg, dur_timbrado_time AS durtimbrado,
       if(disconnect_connect_seconds = 0, 'A', 'R') AS tipo_de_respuesta,
       disconnect_connect_seconds AS duracionllamada_seg, disconnect_connect_time AS duracionllamada,
       'IVR' AS telf_died
FROM ({TRACED_ENRICHED_CALLS})
"""
