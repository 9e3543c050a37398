WITH triaged AS (
    SELECT *, CASE
        WHEN contains(message, 'OptimisticLockException') THEN 'lock_conflict'
        WHEN contains(message, 'PermissionDeniedException') THEN 'denied'
        WHEN regexp_matches(message, '(^|\n)Could not commit') THEN 'failed_commit'
        WHEN regexp_matches(message, '(^|\n)Attempt [0-9]+') AND category = 'app.tx.RetryGuard' THEN 'commit_retry'
        WHEN regexp_matches(message, 'Container ''[^''\n]*'' is not running here') THEN 'missing_container'
        WHEN level IN ('WARN', 'ERROR', 'FATAL') THEN 'unexplained'
    END AS issue
    FROM {{logs/read_server_log}}
    WHERE level IS NOT NULL
)
SELECT file, issue, server_id, count(*) AS records, min(line_no) AS first_line_no,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM triaged
WHERE issue IS NOT NULL
GROUP BY ALL
