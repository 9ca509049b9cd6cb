"""DuckDB SQL for the help desk data quality checks."""

from deskline.tickets.report_sql import VALID_TICKETS, ticket_class_expr

_TICKETS, _USERS = "tickets", "desk_users"
_REFERENCED_TABLES = {
    "tickets.itilcategories_id": "desk_categories",
    "tickets.locations_id": "desk_locations",
    "tickets.users_id_recipient": _USERS,
    "tickets.users_id_lastupdater": _USERS,
    "tickets.entities_id": "desk_lookups WHERE kind = 'entity'",
    "tickets.requesttypes_id": "desk_lookups WHERE kind = 'requesttype'",
    "tickets.olas_id_ttr": "desk_lookups WHERE kind = 'ola'",
    "tickets.slas_id_ttr": "desk_lookups WHERE kind = 'sla'",
    "ticket_users.tickets_id": _TICKETS,
    "ticket_tasks.tickets_id": _TICKETS,
    "ticket_items.tickets_id": _TICKETS,
    "ticket_surveys.tickets_id": _TICKETS,
    "ticket_users.users_id": _USERS,
    "ticket_tasks.users_id": _USERS,
}

REFERENTIAL_INTEGRITY = "UNION ALL".join(f"""
    SELECT '{fk}' AS link,
           count(*) FILTER (found) AS n_matched,
           count(*) FILTER (NOT found AND ref = 0) AS n_unset,
           count(*) FILTER (NOT found AND ref != 0) AS n_dangling
    FROM (SELECT {fk} AS ref, {fk} IN (SELECT id FROM {target}) AS found FROM {fk.partition(".")[0]})
    """ for fk, target in _REFERENCED_TABLES.items())

CATEGORY_USAGE = f"""
SELECT c.id, completename AS category,
       {ticket_class_expr("completename")} AS categoria,
       {ticket_class_expr("completename", fold_accents=False)} AS categoria_as_spelled,
       (SELECT count(*) FROM ({VALID_TICKETS}) WHERE itilcategories_id = c.id) AS n_tickets
FROM desk_categories c
"""
