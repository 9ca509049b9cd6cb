"""DuckDB SQL equivalents of the ticket report's intermediate steps."""

from deskline.tickets.report_sql import (
    ALL_REPORT_ROWS,
    AS_OF,
    FIRST_REQUESTERS,
    ticket_class_expr,
)

_TICKETS_JOIN_REPORT_ROWS = f"tickets JOIN ({ALL_REPORT_ROWS}) USING (id)"

NON_DELETED_TICKETS = "SELECT id, name, status FROM tickets WHERE is_deleted = 0"
KNOWN_STATUS_TICKETS = (
    "SELECT id, name, status FROM tickets WHERE status BETWEEN 1 AND 6"
)
TICKETS_OPENED_YESTERDAY = (
    f"SELECT id, name, opendate FROM tickets WHERE {AS_OF} - opendate::DATE = 1"
)
TICKETS_DUE_FOR_FOLLOW_UP = f"SELECT id, name, opendate FROM tickets WHERE {AS_OF} - opendate::DATE BETWEEN 15 AND 29"
TICKETS_BY_LAST_MODIFIED = (
    "SELECT id, name, date_mod FROM tickets ORDER BY date_mod DESC NULLS LAST, id"
)

USER_NAMES = "SELECT id, firstname, realname, firstname || ' ' || realname AS full_name FROM desk_users"
AUTHORS_AND_UPDATERS = f"""
SELECT id, solicitante_escritor AS author, asignado_a_tecnico AS last_updater FROM ({ALL_REPORT_ROWS})
"""
REQUESTER_NAMES = f"""
SELECT tickets_id, users_id, alternative_email, if(users_id = 0, alternative_email, trim(full_name, ' ')) AS requester
FROM ticket_users LEFT JOIN ({USER_NAMES}) u ON u.id = users_id
WHERE actor_type = 1
"""
SELECTED_REQUESTERS = (
    f"SELECT * FROM ({FIRST_REQUESTERS}) chosen(id, requester_id, requester_email)"
)
REQUESTER_DISPLAY_NAMES = f"""
SELECT id, requester_id, requester_email, solicitante_solicitante AS requester
FROM ({ALL_REPORT_ROWS}) LEFT JOIN ({SELECTED_REQUESTERS}) USING (id)
"""

STATUS_LABELS = (
    f"SELECT id, status, estado AS status_label FROM {_TICKETS_JOIN_REPORT_ROWS}"
)
CATEGORY_LEVELS = """
SELECT t.id, completename AS category, trim(string_split(category, '>')[1], ' ') AS cat_1,
       trim(string_split(category, '>')[1:2][-1], ' ') AS cat_2
FROM tickets t LEFT JOIN desk_categories c ON c.id = itilcategories_id
"""
TICKET_CLASSES = f"""
SELECT t.id, itilcategories_id, {ticket_class_expr("completename")} AS categoria
FROM tickets t LEFT JOIN desk_categories c ON c.id = itilcategories_id
"""
LOCATIONS_AND_SOURCES = f"""
SELECT id, locations_id, ubicacion AS location, requesttypes_id, fuente_de_solicitud AS source
FROM {_TICKETS_JOIN_REPORT_ROWS}
"""
SERVICE_LEVELS = """
SELECT t.id, olas_id_ttr, slas_id_ttr,
       (SELECT name FROM desk_lookups WHERE (kind, level_type, id) = ('ola', 0, olas_id_ttr)) AS ola,
       (SELECT name FROM desk_lookups WHERE (kind, level_type, id) = ('sla', 0, slas_id_ttr)) AS sla
FROM tickets t
"""
