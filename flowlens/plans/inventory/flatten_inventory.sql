SELECT * EXCLUDE (fetched_at, is_current), group_id || ':' || artifact_id || ':' || version AS release_id,
       artifact_id || '_' || version AS container_id
FROM {{inventory/release_entries}}
WHERE kind <> 'manifest'
