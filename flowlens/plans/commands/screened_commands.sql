-- The commands with their task's stored status and the refusal, if any, that does not depend on other commands.
SELECT c.seq, c.task_id, c.action, t.status,
       CASE WHEN t.container_id IS DISTINCT FROM c.container_id THEN 'not_found'
            WHEN p.user_id IS NULL THEN 'denied'
            WHEN c.action = 'skip' AND NOT t.skippable THEN 'not_skippable' END AS refusal
FROM task_command c
LEFT JOIN task t ON t.id = c.task_id
LEFT JOIN {{tasks/permitted_users}} p ON p.task_id = c.task_id AND p.user_id = c.user_id
WHERE c.action IN ('start', 'complete', 'skip')
