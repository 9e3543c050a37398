WITH listed AS (
    SELECT pool_id, server_id, json_extract(unnest(elements), '/process-instance-id') AS listed_id
    FROM {{inventory/readable_responses}}
    WHERE kind = 'instances' AND is_current
), gaps AS (
    SELECT r.pool_id, r.server_id, try_cast(l.listed_id AS BIGINT) AS process_instance_id,
           count(DISTINCT l.server_id) AS listed_by
    FROM {{inventory/pool_replicas}} r
    JOIN listed l ON l.pool_id = r.pool_id AND json_type(l.listed_id) IN ('BIGINT', 'UBIGINT')
    GROUP BY ALL
    HAVING bool_and(l.server_id <> r.server_id)
)
SELECT g.*, p.active
FROM gaps g
LEFT JOIN process_instance p ON p.id = g.process_instance_id
WHERE g.process_instance_id IS NOT NULL
