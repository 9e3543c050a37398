WITH managed AS (
    SELECT pool_id, server_id FROM {{inventory/readable_responses}} WHERE kind = 'server'
    INTERSECT
    SELECT pool_id, server_id FROM {{inventory/readable_responses}} WHERE kind = 'controller'
)
SELECT pool_id, server_id, group_id || ':' || artifact_id || ':' || version AS release_id,
       if(min(kind) = 'controller', 'not_running', 'not_managed') AS difference
FROM {{inventory/release_entries}}
SEMI JOIN managed USING (pool_id, server_id)
WHERE is_current AND kind <> 'manifest'
GROUP BY pool_id, server_id, release_id
HAVING count(DISTINCT kind) = 1
