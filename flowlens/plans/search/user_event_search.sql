SELECT position, task_id, id, log_time, type, value, user_id
FROM {{events/latest_events_per_user}}
WHERE user_id = 'flowadmin'
