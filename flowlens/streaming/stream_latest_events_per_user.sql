SELECT e.user_id, CAST(row_number() OVER newest - 1 AS INTEGER) AS position, e.id, e.task_id, e.log_time, e.type,
       v.value AS request_id
FROM {{events/tracked_events}} e
JOIN {{variables/latest_task_variables}} v ON v.task_id = e.task_id AND v.name = 'requestId'
WHERE e.user_id IS NOT NULL
WINDOW newest AS (PARTITION BY e.user_id ORDER BY e.log_time DESC, e.id DESC)
QUALIFY position < 2
