SELECT c.seq, c.task_id, t.id IS NOT NULL AS found, t.description, t.status, t.actual_owner_id, t.process_instance_id,
       t.skippable,
       CASE WHEN t.id IS NOT NULL THEN coalesce(v.variables, []) END AS variables,
       CASE WHEN t.id IS NOT NULL THEN coalesce(o.owners, []) END AS potential_owners
FROM task_command c
LEFT JOIN task t ON t.id = c.task_id AND t.container_id = c.container_id
LEFT JOIN (
    SELECT task_id, list(struct_pack(name, value) ORDER BY name) AS variables
    FROM {{variables/latest_task_variables}}
    GROUP BY task_id
) v ON v.task_id = t.id
LEFT JOIN (
    SELECT task_id, list(entity_id ORDER BY entity_id) AS owners FROM potential_owner GROUP BY task_id
) o ON o.task_id = t.id
WHERE c.action = 'get'
