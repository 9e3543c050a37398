WITH tasks AS (
    SELECT p.process_id, t.name AS task_name, c.closed_at,
           (SELECT max(sla_due_date) FROM node_instance_log n WHERE n.work_item_id = t.work_item_id) AS deadline
    FROM task t
    LEFT JOIN process_instance p ON p.id = t.process_instance_id
    LEFT JOIN {{events/task_cycle_times}} c ON c.task_id = t.id
), judged AS (
    SELECT *, CASE WHEN closed_at <= deadline THEN 'met'
                   WHEN closed_at IS NULL AND deadline >= TIMESTAMP '2023-07-01' THEN 'pending'
                   ELSE 'breached' END AS verdict
    FROM tasks
    WHERE deadline IS NOT NULL
)
SELECT process_id, task_name, CAST(date_trunc('month', deadline) AS DATE) AS due_month,
       count(*) FILTER (verdict = 'met') AS met, count(*) FILTER (verdict = 'breached') AS breached,
       count(*) FILTER (verdict = 'pending') AS pending,
       avg(CAST(verdict = 'breached' AS INTEGER)) FILTER (verdict <> 'pending') AS breach_rate
FROM judged
GROUP BY ALL
