WITH activity AS (
    SELECT id AS instance, start_date AS moment FROM process_instance
    UNION ALL SELECT process_instance_id, log_date FROM node_instance_log
    UNION ALL SELECT process_instance_id, log_date FROM variable_log
    UNION ALL SELECT t.process_instance_id, e.log_time FROM task t JOIN task_event e ON e.task_id = t.id
), open_entries AS (
    SELECT *
    FROM (SELECT * FROM node_instance_log WHERE type = 0)
    ANTI JOIN (SELECT * FROM node_instance_log WHERE type = 1) USING (process_instance_id, node_instance_id)
)
SELECT p.id AS process_instance_id, p.container_id, max(a.moment) AS last_activity,
       (SELECT count(DISTINCT node_instance_id) FROM open_entries o WHERE o.process_instance_id = p.id) AS open_visits,
       (SELECT arg_max_null(node_name, o.id) FROM open_entries o WHERE o.process_instance_id = p.id) AS waiting_at
FROM process_instance p
JOIN activity a ON a.instance = p.id
WHERE p.active
GROUP BY p.id, p.container_id
HAVING last_activity < TIMESTAMP '2023-06-01'
