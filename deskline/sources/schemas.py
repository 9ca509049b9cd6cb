"""Explicit table schemas. Schema inference is avoided because it would strip leading zeros from phone numbers."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 129 fields of a call detail record (CDR), in the order the PBX writes them.
RECORD_COLUMNS = tuple("""
    cdrrecordtype globalcallid_callmanagerid globalcallid_callid origlegcallidentifier
    datetimeorigination orignodeid origspan origipaddr callingpartynumber callingpartyunicodeloginuserid
    origcause_location origcause_value origprecedencelevel origmediatransportaddress_ip
    origmediatransportaddress_port origmediacap_payloadcapability origmediacap_maxframesperpacket
    origmediacap_g723bitrate origvideocap_codec origvideocap_bandwidth origvideocap_resolution
    origvideotransportaddress_ip origvideotransportaddress_port origrsvpaudiostat origrsvpvideostat
    destlegidentifier destnodeid destspan destipaddr originalcalledpartynumber finalcalledpartynumber
    finalcalledpartyunicodeloginuserid destcause_location destcause_value destprecedencelevel
    destmediatransportaddress_ip destmediatransportaddress_port destmediacap_payloadcapability
    destmediacap_maxframesperpacket destmediacap_g723bitrate destvideocap_codec destvideocap_bandwidth
    destvideocap_resolution destvideotransportaddress_ip destvideotransportaddress_port
    destrsvpaudiostat destrsvpvideostat datetimeconnect datetimedisconnect lastredirectdn pkid
    originalcalledpartynumberpartition callingpartynumberpartition finalcalledpartynumberpartition
    lastredirectdnpartition duration origdevicename destdevicename origcallterminationonbehalfof
    destcallterminationonbehalfof origcalledpartyredirectonbehalfof lastredirectredirectonbehalfof
    origcalledpartyredirectreason lastredirectredirectreason destconversationid globalcallid_clusterid
    joinonbehalfof call_comment authcodedescription authorizationlevel clientmattercode origdtmfmethod
    destdtmfmethod callsecuredstatus origconversationid origmediacap_bandwidth destmediacap_bandwidth
    authorizationcodevalue outpulsedcallingpartynumber outpulsedcalledpartynumber origipv4v6addr
    destipv4v6addr origvideocap_codec_channel2 origvideocap_bandwidth_channel2
    origvideocap_resolution_channel2 origvideotransportaddress_ip_channel2
    origvideotransportaddress_port_channel2 origvideochannel_role_channel2 destvideocap_codec_channel2
    destvideocap_bandwidth_channel2 destvideocap_resolution_channel2
    destvideotransportaddress_ip_channel2 destvideotransportaddress_port_channel2
    destvideochannel_role_channel2 incomingprotocolid incomingprotocolcallref outgoingprotocolid
    outgoingprotocolcallref currentroutingreason origroutingreason lastredirectingroutingreason
    huntpilotpartition huntpilotdn calledpartypatternusage incomingicid incomingorigioi incomingtermioi
    outgoingicid outgoingorigioi outgoingtermioi outpulsedoriginalcalledpartynumber
    outpulsedlastredirectingnumber wascallqueued totalwaittimeinqueue callingpartynumber_uri
    originalcalledpartynumber_uri finalcalledpartynumber_uri lastredirectdn_uri mobilecallingpartynumber
    finalmobilecalledpartynumber origmobiledevicename destmobiledevicename origmobilecallduration
    destmobilecallduration mobilecalltype originalcalledpartypattern finalcalledpartypattern
    lastredirectingpartypattern huntpilotpattern
    """.split())
# The same fields as named in the CSV headers, lowercased.
FILE_COLUMNS = tuple(
    "comment" if name == "call_comment" else name for name in RECORD_COLUMNS
)

_TEXT = StringType()
_ID = LongType()
_CODE = IntegerType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLE_SCHEMAS = {
    "call_records": _build_schema(
        source_file=_TEXT, **dict.fromkeys(RECORD_COLUMNS, _TEXT)
    ),
    "call_files": _build_schema(file_path=_TEXT, file_text=_TEXT),
    "agent_roster": _build_schema(
        nombre_jabber=_TEXT,
        anexo=_TEXT,
        nombre_de_agente=_TEXT,
        turno=_TEXT,
        equipo=_TEXT,
        sede=_TEXT,
        supervisor=_TEXT,
        observaciones=_TEXT,
    ),
    "tickets": _build_schema(
        id=_ID,
        name=_TEXT,
        content=_TEXT,
        status=_CODE,
        priority=_CODE,
        is_deleted=_CODE,
        opendate=_TIME,
        date_mod=_TIME,
        closedate=_TIME,
        entities_id=_ID,
        itilcategories_id=_ID,
        requesttypes_id=_ID,
        locations_id=_ID,
        users_id_recipient=_ID,
        users_id_lastupdater=_ID,
        olas_id_ttr=_ID,
        slas_id_ttr=_ID,
    ),
    "ticket_users": _build_schema(
        id=_ID, tickets_id=_ID, users_id=_ID, actor_type=_CODE, alternative_email=_TEXT
    ),
    "ticket_tasks": _build_schema(
        id=_ID, tickets_id=_ID, users_id=_ID, taskdate=_TIME, actiontime=_CODE
    ),
    "ticket_items": _build_schema(id=_ID, tickets_id=_ID, itemtype=_TEXT, items_id=_ID),
    "ticket_surveys": _build_schema(
        id=_ID,
        tickets_id=_ID,
        date_begin=_TIME,
        date_answered=_TIME,
        satisfaction=_CODE,
    ),
    "ticket_status_changes": _build_schema(
        id=_ID, tickets_id=_ID, changed_at=_TIME, old_status=_CODE, new_status=_CODE
    ),
    "desk_users": _build_schema(id=_ID, firstname=_TEXT, realname=_TEXT, phone=_TEXT),
    "desk_categories": _build_schema(id=_ID, completename=_TEXT),
    "desk_locations": _build_schema(id=_ID, completename=_TEXT),
    "desk_lookups": _build_schema(
        id=_ID, kind=_TEXT, name=_TEXT, level_type=_CODE, limit_hours=_CODE
    ),
}

DESK_TABLES = tuple(
    name for name in TABLE_SCHEMAS if name.startswith(("ticket", "desk"))
)
