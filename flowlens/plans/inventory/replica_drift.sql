SELECT r.pool_id, r.server_id, e.group_id || ':' || e.artifact_id || ':' || e.version AS release_id,
       count(DISTINCT e.server_id) AS listed_by, r.replicas
FROM {{inventory/pool_replicas}} r
JOIN {{inventory/release_entries}} e ON e.pool_id = r.pool_id AND e.kind = 'server' AND e.is_current
GROUP BY ALL
HAVING bool_and(e.server_id <> r.server_id)
