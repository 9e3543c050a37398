WITH inbox AS (
    SELECT p.user_id, t.id AS task_id, t.status,
           (SELECT max(last_modification_date) FROM audit_task a WHERE a.task_id = t.id) AS last_modification_date,
           p.user_id IS NOT DISTINCT FROM t.actual_owner_id AS is_actual_owner
    FROM {{tasks/permitted_users}} p
    JOIN task t ON t.id = p.task_id
    WHERE t.status IN ('Ready', 'Started') AND p.user_id IN (SELECT user_id FROM membership)
)
SELECT user_id, CAST(row_number() OVER newest - 1 AS INTEGER) AS position, * EXCLUDE (user_id)
FROM inbox
WINDOW newest AS (PARTITION BY user_id ORDER BY last_modification_date DESC NULLS LAST, task_id)
QUALIFY position < 10
