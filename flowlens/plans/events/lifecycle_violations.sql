WITH RECURSIVE moves (type, origin, target) AS (
    VALUES ('ACTIVATED', 'Created', 'Ready'), ('STARTED', 'Ready', 'Started'), ('RELEASED', 'Started', 'Ready'),
           ('COMPLETED', 'Started', 'Completed'), ('SKIPPED', 'Ready', 'Skipped'), ('SKIPPED', 'Started', 'Skipped'),
           ('ABORTED', 'Ready', 'Aborted'), ('ABORTED', 'Started', 'Aborted')
), queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY id) AS turn
    FROM (SELECT DISTINCT * FROM task_event WHERE type IN (SELECT type FROM moves))
), replay (task_id, turn, state_before, state_after) AS (
    SELECT task_id, turn - 1, 'Created', 'Created' FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.task_id, q.turn, r.state_after, coalesce(m.target, r.state_after)
    FROM replay r
    JOIN queue q ON q.task_id = r.task_id AND q.turn = r.turn + 1
    LEFT JOIN moves m ON m.type = q.type AND m.origin = r.state_after
)
SELECT id, task_id, type, user_id, state_before
FROM queue
JOIN replay USING (task_id, turn)
WHERE state_before = state_after
