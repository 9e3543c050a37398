WITH writes AS (
    SELECT 'task' AS scope, task_id AS holder, name, id, value, modification_date AS written
    FROM task_variable WHERE name IN ('taskType', 'requestId', 'facilityId', 'partyId', 'overview')
    UNION ALL
    SELECT 'process', process_instance_id, variable_id, id, value, log_date
    FROM variable_log WHERE variable_id IN ('stage', 'count')
), changed AS (
    SELECT scope, holder
    FROM writes
    GROUP BY scope, holder, name
    HAVING arg_max_null(value, id) IS DISTINCT FROM arg_max_null(value, id) FILTER (written < TIMESTAMP '2023-06-01')
), tasks AS (
    SELECT task_id, task_type, request_id, facility_id, party_id, overview, stage, counter,
           CAST((SELECT count(*) FROM changed WHERE scope = 'task' AND holder = own.task_id)
                + (SELECT count(*) FROM changed WHERE scope = 'process' AND holder = inherited.process_instance_id)
                AS INTEGER) AS changed_columns
    FROM {{variables/with_task_variables}} own
    JOIN {{variables/with_process_variables}} inherited USING (task_id)
)
SELECT * FROM tasks WHERE changed_columns > 0
