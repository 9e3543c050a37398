SELECT server_id, operation, count(*) AS requests, count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'unanswered') AS unanswered,
       median(latency_ms) FILTER (outcome = 'ok') AS median_ms, max(latency_ms) FILTER (outcome = 'ok') AS max_ms
FROM {{logs/request_latency}}
GROUP BY server_id, operation
