SELECT e.task_id, e.id, e.log_time, e.type, v.value, e.user_id
FROM {{events/tracked_events}} e
JOIN task_variable v ON v.task_id = e.task_id AND v.name = 'requestId'
