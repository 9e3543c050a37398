WITH matched AS (
    SELECT ts, regexp_extract(message, 'User ''([^'']*)'' may not ([A-Za-z]+) task ([0-9]{1,18})$',
                              ['user_id', 'operation', 'digits']) AS part
    FROM {{logs/log_headers}}
), denied AS (
    SELECT part.user_id, part.operation, try_cast(part.digits AS BIGINT) AS task_id, count(*) AS denials,
           max(ts) AS last_ts
    FROM matched
    WHERE part.operation <> ''
    GROUP BY ALL
)
SELECT d.*, CASE WHEN d.task_id NOT IN (SELECT id FROM task) THEN 'unknown_task'
                 WHEN p.user_id IS NOT NULL THEN 'permitted_now'
                 ELSE 'still_denied' END AS verdict
FROM denied d
LEFT JOIN {{tasks/permitted_users}} p ON p.task_id = d.task_id AND p.user_id = d.user_id
