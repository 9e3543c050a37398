SELECT pool_id, server_id, group_id, artifact_id, deployed_version AS version, matches
FROM {{inventory/wanted_releases}}
WHERE kind = 'server'
