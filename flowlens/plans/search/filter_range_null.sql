WITH tasks AS (
    SELECT a.task_id, a.due_date, t.actual_owner_id AS actual_owner FROM task t JOIN audit_task a ON a.task_id = t.id
)
SELECT 'window' AS spec, * FROM tasks
WHERE due_date >= '2023-03-01 12:00:00' AND due_date <= '2023-05-31 12:00:00' AND actual_owner <> 'flowadmin'
UNION ALL
SELECT 'outside', * FROM tasks WHERE due_date < '2023-03-01 12:00:00' OR due_date > '2023-05-31 12:00:00'
UNION ALL
SELECT 'undated', * FROM tasks WHERE due_date IS NULL AND actual_owner IS NOT NULL
