SELECT task_id, name, id, value
FROM task_variable
WHERE id IN (SELECT max(id) FROM task_variable GROUP BY task_id, name)
