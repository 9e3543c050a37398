WITH conflicts AS (
    SELECT ts, server_id, regexp_extract(list_filter(
        string_split(concat_ws(' ', '[' || category || ']', thread, message), chr(10)),
        lambda line: contains(line, 'OptimisticLockException') AND regexp_matches(line, '\[Session#[0-9]+\]')
    )[1], '\[Session#([0-9]+)\]', 1) AS session_id
    FROM {{logs/read_server_log}}
    WHERE ts IS NOT NULL
), starts AS (
    SELECT session_id, ts AS first_ts
    FROM conflicts
    WHERE session_id IS NOT NULL
    QUALIFY coalesce(ts > lag(ts) OVER (PARTITION BY session_id ORDER BY ts) + INTERVAL 60 SECOND, true)
)
SELECT c.session_id, s.first_ts, max(c.ts) AS last_ts, count(*) AS failures, count(DISTINCT c.server_id) AS servers
FROM conflicts c
ASOF JOIN starts s ON s.session_id = c.session_id AND c.ts >= s.first_ts
GROUP BY c.session_id, s.first_ts
