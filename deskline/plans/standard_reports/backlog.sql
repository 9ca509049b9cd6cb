-- The tickets that are not closed yet, per status.
SELECT status, count(*) AS n_tickets
FROM tickets
WHERE is_deleted = 0
  AND status BETWEEN 1 AND 5
GROUP BY status
