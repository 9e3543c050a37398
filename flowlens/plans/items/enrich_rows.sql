WITH checked AS (
    SELECT *, CASE WHEN name IS NULL THEN 'missing_parameter'
                   WHEN coalesce(body, '') = '' THEN 'handler_failed' END AS error
    FROM http_response
    WHERE kind = 'items'
)
SELECT response_id, name, CASE WHEN error IS NULL THEN strlen(body) END AS body_bytes,
       CASE WHEN error IS NULL THEN sha256(body) END AS checksum, error
FROM checked
