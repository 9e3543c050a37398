SELECT t.id AS task_id, t.status, max(a.due_date) AS due_date, max(a.last_modification_date) AS last_modification_date,
       max(n.sla_due_date) AS sla_due_date, least(max(a.due_date), max(n.sla_due_date)) AS first_deadline
FROM task t
JOIN audit_task a ON a.task_id = t.id
JOIN node_instance_log n ON n.work_item_id = t.work_item_id
GROUP BY t.id, t.status
