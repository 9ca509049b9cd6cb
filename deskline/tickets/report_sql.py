"""DuckDB SQL for the ticket reports as of the default run date."""

from deskline.settings import DEFAULT_AS_OF

AS_OF = f"DATE '{DEFAULT_AS_OF}'"

VALID_TICKETS = "SELECT * FROM tickets WHERE is_deleted = 0 AND status BETWEEN 1 AND 6"


def ticket_class_expr(path: str, fold_accents: bool = True) -> str:
    def normalize(text: str) -> str:
        return (
            f"translate(upper({text}), 'ÁÉÍÓÚÜÑ', 'AEIOUUN')"
            if fold_accents
            else f"upper({text})"
        )

    first_level = normalize(f"string_split({path}, '>')[1]")
    second_level = normalize(f"string_split({path}, '>')[1:2][-1]")
    return f"""
    CASE WHEN contains({first_level}, {normalize("'PERÚEDUCA'")}) THEN 'PerúEduca'
         WHEN contains({first_level}, 'CUENTAS WORKSPACE') THEN 'CUENTAS GOOGLE WORKSPACE'
         WHEN contains({first_level}, 'OTROS') THEN 'OTROS'
         WHEN contains({second_level}, {normalize("'TECNOLÓGICA'")}) THEN 'TABLETAS'
         WHEN contains({second_level}, {normalize("'PEDAGÓGICA'")}) THEN 'APRENDO EN CASA'
         ELSE 'SIN DEFINICION' END"""


TICKETS_WITH_CLASS = f"""
SELECT t.*, {ticket_class_expr("c.completename")} AS categoria
FROM ({VALID_TICKETS}) t
LEFT JOIN desk_categories c ON c.id = t.itilcategories_id
"""

FIRST_REQUESTERS = """
SELECT tickets_id, users_id, alternative_email
FROM ticket_users
WHERE actor_type = 1
QUALIFY row_number() OVER (PARTITION BY tickets_id ORDER BY users_id, alternative_email NULLS FIRST) = 1
"""

ALL_REPORT_ROWS = f"""
SELECT t.id,
       t.name AS titulo,
       CASE t.status WHEN 1 THEN 'Nuevo' WHEN 2 THEN 'En curso (asignada)' WHEN 3 THEN 'En curso (planificado)'
            WHEN 4 THEN 'Pendiente' WHEN 5 THEN 'Resuelto' WHEN 6 THEN 'Cerrado' ELSE t.status::TEXT END AS estado,
       t.opendate AS fecha_de_apertura,
       trim(author.firstname || ' ' || author.realname, ' ') AS solicitante_escritor,
       CASE WHEN r.users_id = 0 THEN r.alternative_email
            ELSE trim(requester.firstname || ' ' || requester.realname, ' ') END AS solicitante_solicitante,
       r.alternative_email AS notificaciones_correo_para_el_seguimiento,
       updater.firstname || ' ' || updater.realname AS asignado_a_tecnico,
       {ticket_class_expr("category.completename")} AS categoria,
       place.completename AS ubicacion,
       origin.name AS fuente_de_solicitud,
       t.closedate AS fecha_de_resolucion
FROM tickets t
LEFT JOIN desk_categories category ON category.id = t.itilcategories_id
LEFT JOIN ({FIRST_REQUESTERS}) r ON r.tickets_id = t.id
LEFT JOIN desk_users requester ON requester.id = r.users_id
LEFT JOIN desk_users author ON author.id = t.users_id_recipient
LEFT JOIN desk_users updater ON updater.id = t.users_id_lastupdater
LEFT JOIN desk_locations place ON place.id = t.locations_id
LEFT JOIN desk_lookups origin ON origin.id = t.requesttypes_id AND origin.kind = 'requesttype'
"""

_VALID_REPORT_ROWS = (
    f"{ALL_REPORT_ROWS} WHERE t.is_deleted = 0 AND t.status BETWEEN 1 AND 6"
)

DAILY_REPORT = f"{_VALID_REPORT_ROWS} AND t.opendate::DATE = {AS_OF} - 1"

FOLLOW_UP_REPORT = (
    f"{_VALID_REPORT_ROWS} AND t.opendate::DATE BETWEEN {AS_OF} - 29 AND {AS_OF} - 15"
)

REPORT_HISTORY = f"SELECT fecha_de_apertura::DATE AS report_day, * FROM ({_VALID_REPORT_ROWS}) WHERE report_day < {AS_OF}"

CSV_EXPORT = f"""
SELECT id, nullif(name, '') AS name, nullif(content, '') AS content, status, opendate FROM ({VALID_TICKETS})
"""
