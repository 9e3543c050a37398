SELECT v.value AS request_id, e.user_id, count(*) AS events, count(DISTINCT e.task_id) AS tasks,
       last(e.id ORDER BY e.log_time, e.id) AS last_event_id, last(e.type ORDER BY e.log_time, e.id) AS last_type,
       max(e.log_time) AS last_time
FROM {{events/tracked_events}} e
JOIN (SELECT DISTINCT task_id, value FROM task_variable WHERE name = 'requestId' AND value IS NOT NULL) v USING (task_id)
GROUP BY v.value, e.user_id
