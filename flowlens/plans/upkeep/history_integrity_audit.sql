WITH tasks AS (SELECT id FROM task), instances AS (SELECT id FROM process_instance)
SELECT 'audit_task.task_id' AS rule, count(*) AS checked, count(*) FILTER (task_id NOT IN (FROM tasks)) AS violations
FROM audit_task
UNION ALL SELECT 'task_variable.task_id', count(*), count(*) FILTER (task_id NOT IN (FROM tasks)) FROM task_variable
UNION ALL SELECT 'potential_owner.task_id', count(*), count(*) FILTER (task_id NOT IN (FROM tasks)) FROM potential_owner
UNION ALL SELECT 'task_event.task_id', count(*), count(*) FILTER (task_id NOT IN (FROM tasks)) FROM task_event
UNION ALL SELECT 'task.process_instance_id', count(*),
                 count(process_instance_id) FILTER (process_instance_id NOT IN (FROM instances)) FROM task
UNION ALL SELECT 'variable_log.process_instance_id', count(*),
                 count(*) FILTER (process_instance_id NOT IN (FROM instances)) FROM variable_log
UNION ALL SELECT 'node_instance_log.process_instance_id', count(*),
                 count(*) FILTER (process_instance_id NOT IN (FROM instances)) FROM node_instance_log
UNION ALL SELECT 'process_instance.parent_id', count(*),
                 count(parent_id) FILTER (parent_id NOT IN (FROM instances)) FROM process_instance
UNION ALL SELECT 'task.no_audit', count(*), count(*) FILTER (id NOT IN (SELECT task_id FROM audit_task)) FROM task
UNION ALL SELECT 'task.many_audits', count(*),
                 count(*) FILTER (id IN (SELECT task_id FROM audit_task GROUP BY task_id HAVING count(*) > 1)) FROM task
UNION ALL SELECT 'task.no_node', count(*),
                 count(*) FILTER (NOT EXISTS (FROM node_instance_log n WHERE n.work_item_id = task.work_item_id))
          FROM task
