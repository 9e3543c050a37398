WITH deciding AS (
    SELECT DISTINCT ON (task_id) *
    FROM task_event
    WHERE type IN ('ACTIVATED', 'RELEASED', 'STARTED', 'COMPLETED', 'SKIPPED', 'ABORTED')
    ORDER BY id DESC
)
SELECT task_id, if(type = 'STARTED', 'Started', 'Ready') AS status, log_time AS changed_at, user_id AS changed_by,
       request_id, facility_id, party_id
FROM deciding
LEFT JOIN {{variables/variables_to_columns}} USING (task_id)
WHERE type IN ('ACTIVATED', 'RELEASED', 'STARTED')
