WITH tasks AS (
    SELECT task_id, request_id, facility_id, party_id
    FROM {{variables/with_task_variables}}
    WHERE request_id IN ('R1', 'R2')
)
SELECT 'loose' AS spec, * FROM tasks
UNION ALL SELECT 'strict', * FROM tasks WHERE facility_id IN ('F1', 'F2') OR party_id IN ('P1', 'P2')
UNION ALL SELECT 'negated', * FROM tasks WHERE facility_id NOT IN ('F1', 'F2') AND party_id NOT IN ('P1', 'P2')
