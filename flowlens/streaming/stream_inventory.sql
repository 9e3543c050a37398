SELECT DISTINCT pool_id, server_id, group_id, artifact_id, version, response_id, fetched_at
FROM {{inventory/release_entries}}
WHERE kind = 'server' AND is_current
