SELECT task_id, due_date, closed_at, if(closed_at IS NULL, 'open', 'closed_late') AS state
FROM {{events/task_cycle_times}}
JOIN (SELECT task_id, max(due_date) AS due_date FROM audit_task GROUP BY task_id) USING (task_id)
WHERE due_date < (SELECT max(log_time) FROM task_event) AND (closed_at IS NULL OR closed_at > due_date)
