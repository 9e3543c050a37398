-- Every current server and controller list, set against each artifact in its pool's manifest.
WITH entries AS (
    SELECT * FROM {{inventory/release_entries}} WHERE is_current
), wanted AS (
    SELECT DISTINCT ON (pool_id, group_id, artifact_id) * FROM entries WHERE kind = 'manifest' ORDER BY pos DESC
)
SELECT s.kind, s.pool_id, s.server_id, w.group_id, w.artifact_id, w.version AS wanted_version,
       coalesce(last(e.version ORDER BY e.pos), '') AS deployed_version, count(e.pos) AS matches
FROM {{inventory/readable_responses}} s
JOIN wanted w ON w.pool_id = s.pool_id
LEFT JOIN entries e ON e.response_id = s.response_id AND e.group_id = w.group_id AND e.artifact_id = w.artifact_id
WHERE s.is_current AND s.kind IN ('server', 'controller')
GROUP BY ALL
