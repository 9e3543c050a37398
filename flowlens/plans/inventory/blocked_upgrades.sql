SELECT e.pool_id, e.server_id, p.container_id,
       count(DISTINCT p.id) AS active_instances, min(p.start_date) AS oldest_start
FROM {{inventory/release_entries}} e
JOIN process_instance p ON p.active AND p.container_id = e.artifact_id || '_' || e.version
WHERE e.kind = 'server' AND e.is_current
GROUP BY ALL
