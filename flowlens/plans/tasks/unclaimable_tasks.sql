WITH uncovered AS (
    SELECT id AS task_id, status, actual_owner_id, created_on,
           (SELECT count(DISTINCT entity_id) FROM potential_owner o WHERE o.task_id = t.id) AS potential_owner_count
    FROM task t
    WHERE status IN ('Ready', 'Started')
      AND id NOT IN (SELECT task_id FROM {{tasks/permitted_users}} WHERE user_id IN (SELECT user_id FROM membership))
)
SELECT *, if(potential_owner_count = 0 AND actual_owner_id IS NULL, 'no_owner', 'unknown_owners') AS reason
FROM uncovered
