SELECT server_id, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS records,
       count(*) FILTER (level = 'WARN') AS warnings, count(*) FILTER (level IN ('ERROR', 'FATAL')) AS errors,
       count(*) FILTER (starts_with(message, 'Could not commit')) AS failed_commits
FROM {{logs/log_headers}}
WHERE ts IS NOT NULL
GROUP BY ALL
