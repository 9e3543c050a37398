SELECT 'task' AS scope, task_id AS holder_id, name, id, value FROM {{variables/latest_task_variables}}
UNION ALL
SELECT 'process', process_instance_id, variable_id, id, value FROM {{variables/latest_variable_rows}}
