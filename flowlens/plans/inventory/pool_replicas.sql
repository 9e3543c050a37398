-- Every server that was ever polled, with the size of its pool.
SELECT pool_id, server_id, count(*) OVER (PARTITION BY pool_id) AS replicas
FROM http_response
GROUP BY pool_id, server_id
