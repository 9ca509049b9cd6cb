-- The seconds of work that each user has logged. User 0 stands for tasks without an author.
SELECT users_id, sum(actiontime) AS task_seconds
FROM ticket_tasks
GROUP BY users_id
