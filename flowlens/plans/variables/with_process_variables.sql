WITH latest AS {{variables/latest_variable_rows}}
SELECT t.id AS task_id, t.process_instance_id,
       (SELECT value FROM latest v
        WHERE v.process_instance_id = t.process_instance_id AND variable_id = 'stage') AS stage,
       (SELECT value FROM latest v
        WHERE v.process_instance_id = t.process_instance_id AND variable_id = 'count') AS counter
FROM task t
