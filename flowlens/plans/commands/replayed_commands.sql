-- Each task's commands applied one after the other.
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY seq) AS turn FROM {{commands/screened_commands}}
), replay (task_id, turn, status_before, status_after) AS (
    SELECT task_id, turn - 1, status, status FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.task_id, q.turn, r.status_after,
           CASE WHEN q.refusal IS NOT NULL THEN r.status_after
                WHEN q.action = 'start' AND r.status_after = 'Ready' THEN 'Started'
                WHEN q.action = 'complete' AND r.status_after = 'Started' THEN 'Completed'
                WHEN q.action = 'skip' AND r.status_after IN ('Ready', 'Started') THEN 'Skipped'
                ELSE r.status_after END
    FROM replay r
    JOIN queue q ON q.task_id = r.task_id AND q.turn = r.turn + 1
)
SELECT seq, task_id, action, coalesce(refusal, if(status_before = status_after, 'bad_status', 'ok')) AS outcome,
       CASE WHEN refusal IS DISTINCT FROM 'not_found' THEN status_after END AS new_status
FROM queue
JOIN replay USING (task_id, turn)
