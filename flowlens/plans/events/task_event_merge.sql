SELECT CAST(log_time AS DATE) AS log_day, type, count(DISTINCT id) AS events, count(DISTINCT task_id) AS tasks,
       min(id) AS first_id, max(id) AS last_id
FROM task_event
GROUP BY ALL
