"""DuckDB SQL for identity resolution and call-to-ticket attribution."""

from deskline.calls.reports_sql import INBOUND_CALLS
from deskline.tickets.report_sql import VALID_TICKETS

IDENTITY_CLUSTERS = """
WITH RECURSIVE contacts AS (
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM desk_users
    WHERE length(contact) >= 7 AND trim(contact, '0') != ''
    UNION
    SELECT users_id, lower(trim(alternative_email, ' '))
    FROM ticket_users
    WHERE contains(alternative_email, '@') AND users_id IN (SELECT id FROM desk_users)
), reached AS (
    SELECT id AS users_id, id AS other FROM desk_users
    UNION
    SELECT users_id, theirs.id
    FROM reached JOIN contacts mine ON mine.id = other JOIN contacts theirs USING (contact)
)
SELECT users_id, min(other) AS person_id, count(*) AS n_accounts FROM reached GROUP BY ALL
"""

CALL_ATTRIBUTION = f"""
WITH by_telephone AS (
    SELECT id, opendate
    FROM ({VALID_TICKETS})
    WHERE opendate IS NOT NULL
      AND requesttypes_id IN (SELECT id FROM desk_lookups WHERE kind = 'requesttype' AND name = 'Teléfono')
), best AS (
    SELECT t.id, c.call_at, c.anexo
    FROM by_telephone t
    JOIN ticket_users a ON a.tickets_id = t.id AND a.actor_type = 1
    JOIN (SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM desk_users) u ON u.id = a.users_id
    JOIN ({INBOUND_CALLS}) c ON regexp_replace(c.callingpartynumber, '[^0-9]', '', 'g') = u.digits
    WHERE length(u.digits) >= 7 AND c.flag = 'R'
      AND c.call_at BETWEEN t.opendate - INTERVAL 60 MINUTES AND t.opendate
    QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY c.call_at DESC, c.anexo) = 1
)
SELECT id, call_at, anexo FROM by_telephone LEFT JOIN best USING (id)
"""
