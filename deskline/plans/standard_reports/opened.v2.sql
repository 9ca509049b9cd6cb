-- The tickets opened on the day before the run date.
SELECT id, name, status
FROM tickets
WHERE is_deleted = 0
  AND CAST(opendate AS DATE) = date_sub(:as_of, 1)
