SELECT 'active' AS spec, id AS task_id, status FROM task WHERE status = 'Ready' OR status = 'Started'
UNION ALL
SELECT 'given_up', id, status FROM task WHERE status = 'Skipped' OR status = 'Aborted'
