SELECT p.id AS process_instance_id, p.process_id, p.container_id,
       (SELECT count(*) FROM task WHERE process_instance_id = p.id AND status IN ('Ready', 'Started')) AS open_tasks,
       max(e.fetched_at) AS last_listed_at
FROM process_instance p
LEFT JOIN {{inventory/release_entries}} e ON e.kind = 'server' AND p.container_id = e.artifact_id || '_' || e.version
WHERE p.active
GROUP BY p.id, p.process_id, p.container_id
HAVING bool_or(e.is_current) IS NOT TRUE
