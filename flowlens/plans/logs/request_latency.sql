WITH calls AS (
    SELECT *, lead(message) OVER calls AS reply, lead(ts) OVER calls AS reply_ts,
           CASE WHEN message LIKE 'Getting task %' THEN 'get'
                WHEN message LIKE 'Skipping task %' THEN 'skip' END AS operation
    FROM {{logs/log_headers}}
    WHERE category = 'app.api.TaskResource'
    WINDOW calls AS (PARTITION BY file, thread ORDER BY line_no)
)
SELECT file, line_no, server_id, ts, operation,
       CASE WHEN starts_with(reply, if(operation = 'get', 'Returning task content', 'Task skipped')) THEN 'ok'
            WHEN starts_with(reply, 'Returning Failure') THEN 'failed'
            ELSE 'unanswered' END AS outcome,
       CASE WHEN outcome <> 'unanswered' THEN epoch_ms(reply_ts) - epoch_ms(ts) END AS latency_ms
FROM calls
WHERE operation IS NOT NULL
