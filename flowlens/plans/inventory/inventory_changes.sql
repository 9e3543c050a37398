WITH polls AS (
    SELECT *, lag(response_id) OVER (PARTITION BY pool_id, server_id ORDER BY response_id) AS earlier_id
    FROM {{inventory/readable_responses}}
    WHERE kind = 'server'
    QUALIFY earlier_id IS NOT NULL
), containers AS {{inventory/flatten_inventory}}, later AS (
    SELECT p.response_id, c.release_id, p.pool_id, p.server_id, p.fetched_at
    FROM polls p JOIN containers c ON c.response_id = p.response_id
), earlier AS (
    SELECT p.response_id, c.release_id, p.pool_id, p.server_id, p.fetched_at
    FROM polls p JOIN containers c ON c.response_id = p.earlier_id
)
SELECT *, 'deployed' AS change FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'undeployed' FROM (FROM earlier EXCEPT FROM later)
