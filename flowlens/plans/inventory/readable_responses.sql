-- The responses that have an array at the path of their kind, with its elements and whether each is the newest.
WITH located AS (
    SELECT * EXCLUDE (body), json_extract(
        CASE WHEN json_valid(body) THEN body END,
        CASE kind WHEN 'server' THEN '/result/kie-containers/kie-container'
                  WHEN 'controller' THEN '/container-spec'
                  WHEN 'manifest' THEN '/artifacts'
                  WHEN 'instances' THEN '/process-instance'
                  WHEN 'items' THEN '$' END
    ) AS found
    FROM http_response
)
SELECT * EXCLUDE (found), json_extract(found, '$[*]') AS elements,
       response_id = max(response_id) OVER (PARTITION BY kind, pool_id, if(kind = 'manifest', '', server_id))
           AS is_current
FROM located
WHERE json_type(found) = 'ARRAY'
