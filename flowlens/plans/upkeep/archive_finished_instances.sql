WITH instances AS (
    SELECT id FROM process_instance WHERE NOT active AND end_date < TIMESTAMP '2023-04-01'
), tasks AS (
    SELECT id FROM task WHERE process_instance_id IN (FROM instances)
), counts (table_name, all_rows, archived_rows) AS (
    SELECT 'process_instance', count(*), count(*) FILTER (id IN (FROM instances)) FROM process_instance
    UNION ALL SELECT 'task', count(*), count(*) FILTER (id IN (FROM tasks)) FROM task
    UNION ALL SELECT 'node_instance_log', count(*), count(*) FILTER (process_instance_id IN (FROM instances))
              FROM node_instance_log
    UNION ALL SELECT 'variable_log', count(*), count(*) FILTER (process_instance_id IN (FROM instances))
              FROM variable_log
    UNION ALL SELECT 'audit_task', count(*), count(*) FILTER (task_id IN (FROM tasks)) FROM audit_task
    UNION ALL SELECT 'task_variable', count(*), count(*) FILTER (task_id IN (FROM tasks)) FROM task_variable
    UNION ALL SELECT 'potential_owner', count(*), count(*) FILTER (task_id IN (FROM tasks)) FROM potential_owner
    UNION ALL SELECT 'task_event', count(*), count(*) FILTER (task_id IN (FROM tasks)) FROM task_event
)
SELECT table_name, archived_rows, all_rows - archived_rows AS kept_rows FROM counts
