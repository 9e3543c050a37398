SELECT e.id, e.task_id, e.log_time, e.type, e.user_id,
       max(v.id) AS variable_row_id, arg_max_null(v.value, v.id) AS value
FROM {{events/tracked_events}} e
LEFT JOIN task_variable v ON v.task_id = e.task_id AND v.name = 'requestId' AND v.modification_date <= e.log_time
GROUP BY ALL
