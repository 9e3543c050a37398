SELECT t.id AS task_id, t.status AS old_status, coalesce(arg_max(c.new_status, c.seq), t.status) AS status,
       count(*) FILTER (c.outcome = 'ok') AS accepted, count(*) FILTER (c.outcome <> 'ok') AS rejected
FROM task t
LEFT JOIN {{commands/replayed_commands}} c ON c.task_id = t.id
GROUP BY t.id, t.status
