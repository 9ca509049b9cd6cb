"""DuckDB SQL for the per-ticket views."""

from deskline.tickets.report_sql import VALID_TICKETS

REQUESTER_LISTS = f"""
SELECT t.id, string_agg(item, '$$##$$' ORDER BY item) AS requesters, count(item) AS n_items
FROM ({VALID_TICKETS}) t
LEFT JOIN (SELECT DISTINCT tickets_id, users_id || ' ' || alternative_email AS item
           FROM ticket_users WHERE actor_type = 1) ON tickets_id = t.id
GROUP BY ALL
"""

ACTORS = f"""
SELECT DISTINCT t.id, ['requester', 'assignee', 'observer'][t.actor_type] AS actor_role,
       a.users_id, a.alternative_email,
       CASE WHEN a.users_id = 0 THEN a.alternative_email
            ELSE trim(u.firstname || ' ' || u.realname, ' ') END AS actor_name
FROM (SELECT id, unnest([1, 2, 3]) AS actor_type FROM ({VALID_TICKETS})) t
LEFT JOIN ticket_users a ON a.tickets_id = t.id AND a.actor_type = t.actor_type
LEFT JOIN desk_users u ON u.id = a.users_id
"""

DIMENSIONS = f"""
SELECT t.id, e.name AS entity, o.name AS ola, s.name AS sla, c.completename AS category,
       trim(string_split(category, '>')[1], ' ') AS cat_1,
       coalesce(trim(string_split(category, '>')[2], ' '), cat_1) AS cat_2
FROM ({VALID_TICKETS}) t
LEFT JOIN desk_lookups e ON e.kind = 'entity' AND e.id = t.entities_id
LEFT JOIN desk_lookups o ON o.kind = 'ola' AND o.level_type = 0 AND o.id = t.olas_id_ttr
LEFT JOIN desk_lookups s ON s.kind = 'sla' AND s.level_type = 0 AND s.id = t.slas_id_ttr
LEFT JOIN desk_categories c ON c.id = t.itilcategories_id
"""

CHILD_TABLE_SUMMARY = f"""
SELECT t.id,
       (SELECT count(DISTINCT (itemtype, items_id)) FROM ticket_items WHERE tickets_id = t.id) AS n_assets,
       (SELECT count(*) FROM ticket_tasks WHERE tickets_id = t.id) AS n_tasks,
       coalesce((SELECT sum(actiontime) FROM ticket_tasks WHERE tickets_id = t.id), 0)::BIGINT AS task_seconds,
       (SELECT count(DISTINCT u.id) FROM ticket_tasks JOIN desk_users u ON u.id = users_id
        WHERE tickets_id = t.id) AS n_task_authors,
       (SELECT count(*) FROM ticket_surveys WHERE tickets_id = t.id) AS n_surveys
FROM ({VALID_TICKETS}) t
"""
