SELECT r.value AS request_id, count(DISTINCT t.id) AS tasks,
       count(DISTINCT t.id) FILTER (t.status IN ('Ready', 'Started')) AS active_tasks,
       count(DISTINCT t.process_instance_id) AS instances, count(DISTINCT e.id) AS events,
       count(DISTINCT e.user_id) AS users, min(e.log_time) AS first_event_at, max(e.log_time) AS last_event_at,
       arg_max(e.type, e.id) AS last_type
FROM task t
JOIN {{variables/latest_task_variables}} r ON r.task_id = t.id AND r.name = 'requestId' AND r.value IS NOT NULL
LEFT JOIN task_event e ON e.task_id = t.id
GROUP BY r.value
