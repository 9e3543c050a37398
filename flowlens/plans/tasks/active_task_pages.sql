WITH active AS (
    SELECT t.id AS task_id, t.status, request_id, stage,
           (SELECT max(last_modification_date) FROM audit_task a WHERE a.task_id = t.id) AS last_modification_date,
           t.actual_owner_id AS actual_owner, potential_owners
    FROM task t
    JOIN {{variables/with_task_variables}} own ON own.task_id = t.id
    JOIN {{variables/with_process_variables}} inherited ON inherited.task_id = t.id
    LEFT JOIN {{tasks/potential_owners}} o ON o.task_id = t.id
    WHERE t.status IN ('Ready', 'Started')
), numbered AS (
    SELECT row_number() OVER (ORDER BY last_modification_date DESC NULLS LAST, task_id) - 1 AS row_no, * FROM active
)
SELECT row_no // 10 AS page, CAST(row_no - row_no // 10 * 10 AS INTEGER) AS position, * EXCLUDE (row_no) FROM numbered
