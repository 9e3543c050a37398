SELECT user_id, CAST(row_number() OVER newest - 1 AS INTEGER) AS position, task_id, id, log_time, type, value
FROM {{events/variable_events}}
WHERE user_id IS NOT NULL
WINDOW newest AS (PARTITION BY user_id ORDER BY log_time DESC, id DESC, value NULLS LAST)
QUALIFY position < 2
