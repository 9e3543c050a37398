WITH records AS (
    SELECT server_id, ts, category = 'app.boot.Main' AND starts_with(message, 'Server up') AS is_up,
           category = 'app.boot.Main' AND starts_with(message, 'Server stopping') AS is_stop,
           lead(ts) OVER newest_first AS earlier_ts, count(*) FILTER (is_up) OVER newest_first AS later_ups
    FROM {{logs/log_headers}}
    WHERE ts IS NOT NULL AND (category <> 'app.boot.Main' OR regexp_matches(message, '^Server (stopping|up)'))
    WINDOW newest_first AS (PARTITION BY server_id ORDER BY ts DESC, file DESC, line_no DESC)
)
SELECT server_id, coalesce(min(ts) FILTER (is_stop), max(earlier_ts) FILTER (is_up)) AS stopped_at,
       max(ts) FILTER (is_up) AS up_at, (epoch_ms(up_at) - epoch_ms(stopped_at)) / 1000 AS down_seconds,
       count(*) FILTER (is_stop) AS stops, stops > 0 AS clean
FROM records
GROUP BY server_id, later_ups
HAVING stopped_at IS NOT NULL
