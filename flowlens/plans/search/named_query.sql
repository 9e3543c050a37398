SELECT t.container_id, e.user_id, count(DISTINCT e.id) AS completions, max(e.log_time) AS last_time
FROM task_event e
JOIN task t ON t.id = e.task_id
WHERE e.type = 'COMPLETED'
GROUP BY t.container_id, e.user_id
HAVING last_time >= TIMESTAMP '2023-06-01'
