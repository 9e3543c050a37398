-- The elements of server, controller and manifest lists whose group, artifact and version are all strings.
WITH elements AS (
    SELECT * EXCLUDE (elements), generate_subscripts(elements, 1) - 1 AS pos, unnest(elements) AS element
    FROM {{inventory/readable_responses}}
    WHERE kind IN ('server', 'controller', 'manifest')
), parts AS (
    SELECT *, if(kind = 'manifest',
                 json_extract(element, ['/group_id', '/artifact_id', '/version']),
                 json_extract(element, ['/release-id/group-id', '/release-id/artifact-id', '/release-id/version'])
              ) AS part
    FROM elements
)
SELECT response_id, CAST(pos AS INTEGER) AS pos, kind, pool_id, server_id, fetched_at, is_current,
       part[1] ->> '$' AS group_id, part[2] ->> '$' AS artifact_id, part[3] ->> '$' AS version
FROM parts
WHERE json_type(part[1]) = 'VARCHAR' AND json_type(part[2]) = 'VARCHAR' AND json_type(part[3]) = 'VARCHAR'
