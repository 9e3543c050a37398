WITH servers AS (
    SELECT DISTINCT pool_id, server_id FROM http_response
), requests AS (
    SELECT pool_id, server_id AS served_by, CAST(ts AS DATE) AS log_day
    FROM {{logs/request_latency}}
    JOIN servers USING (server_id)
    WHERE ts IS NOT NULL
)
SELECT pool_id, log_day, server_id, count(*) FILTER (served_by = server_id) AS requests,
       avg(CAST(served_by = server_id AS INTEGER)) AS share,
       1 / count(*) OVER (PARTITION BY pool_id, log_day) AS even_share
FROM requests
JOIN servers USING (pool_id)
GROUP BY pool_id, log_day, server_id
