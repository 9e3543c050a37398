WITH failures AS (
    SELECT try_cast(regexp_extract(message, '[0-9]+') AS BIGINT) AS task_id, count(*) AS failures,
           count(DISTINCT server_id) AS servers, max(ts) AS last_failure_at
    FROM {{logs/log_headers}}
    WHERE regexp_matches(message, '^Could not commit task [0-9]{1,18}:')
    GROUP BY ALL
)
SELECT f.*, t.status,
       (SELECT count(DISTINCT e.id) FROM task_event e WHERE e.task_id = f.task_id AND e.type = 'COMPLETED')
           AS completions,
       coalesce(t.status = 'Completed', false) AS suspect
FROM failures f
LEFT JOIN task t ON t.id = f.task_id
