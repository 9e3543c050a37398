SELECT id AS process_instance_id, process_id, container_id, active,
       coalesce((SELECT list(struct_pack(task_id := t.id, name, status, actual_owner_id) ORDER BY t.id)
                 FROM task t
                 WHERE t.process_instance_id = p.id AND status IN ('Ready', 'Started')), []) AS active_tasks
FROM process_instance p
