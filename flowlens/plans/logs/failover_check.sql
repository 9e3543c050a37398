WITH dated AS (
    SELECT *, category = 'app.api.TaskResource' AND regexp_matches(message, '^(Getting|Skipping) task ') AS is_request
    FROM {{logs/log_headers}}
    WHERE ts IS NOT NULL
), starts AS (
    SELECT s.file, s.line_no, s.server_id, s.ts AS up_at,
           max(r.ts) FILTER (r.ts < s.ts) AS idle_from, min(r.ts) FILTER (r.ts >= s.ts) AS resumed_at
    FROM dated s LEFT JOIN (FROM dated WHERE is_request) r USING (server_id)
    WHERE s.category = 'app.boot.Main' AND starts_with(s.message, 'Server up')
    GROUP BY ALL
), peers AS (
    SELECT DISTINCT a.server_id, b.server_id AS peer_id
    FROM (SELECT DISTINCT pool_id, server_id FROM http_response) a
    JOIN (SELECT DISTINCT pool_id, server_id FROM http_response) b USING (pool_id)
    WHERE a.server_id <> b.server_id
), seen AS (
    SELECT s.*, p.peer_id, d.is_request, d.level,
           coalesce(d.ts > s.idle_from, true) AND coalesce(d.ts < s.resumed_at, true) AS in_gap
    FROM starts s LEFT JOIN peers p USING (server_id) LEFT JOIN dated d ON d.server_id = p.peer_id
)
SELECT file, line_no, server_id, up_at, idle_from, resumed_at, count(DISTINCT peer_id) AS peers,
       count(*) FILTER (in_gap AND is_request) AS peer_requests,
       count(*) FILTER (in_gap AND level IN ('ERROR', 'FATAL')) AS peer_errors,
       CASE WHEN peer_errors > 0 THEN 'errors' WHEN peer_requests > 0 THEN 'covered' ELSE 'unproven' END AS verdict
FROM seen
GROUP BY file, line_no, server_id, up_at, idle_from, resumed_at
