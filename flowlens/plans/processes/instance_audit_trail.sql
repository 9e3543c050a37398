WITH entries (process_instance_id, logged_at, source, source_id, task_id, name, value, user_id) AS (
    SELECT process_instance_id, log_date, 'node_instance_log', id, NULL, node_name,
           CASE type WHEN 0 THEN 'entered' WHEN 1 THEN 'left' END, NULL
    FROM node_instance_log
    UNION ALL
    SELECT process_instance_id, log_date, 'variable_log', id, NULL, variable_id, value, NULL FROM variable_log
    UNION ALL
    SELECT t.process_instance_id, v.modification_date, 'task_variable', v.id, t.id, v.name, v.value, NULL
    FROM task_variable v JOIN task t ON t.id = v.task_id
    UNION ALL
    SELECT DISTINCT t.process_instance_id, e.log_time, 'task_event', e.id, t.id, e.type, NULL, e.user_id
    FROM task_event e JOIN task t ON t.id = e.task_id
)
SELECT process_instance_id,
       row_number() OVER (PARTITION BY process_instance_id ORDER BY logged_at, source, source_id) - 1 AS position,
       * EXCLUDE (process_instance_id)
FROM entries
WHERE process_instance_id IN (SELECT id FROM process_instance)
