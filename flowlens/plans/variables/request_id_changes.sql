WITH writes AS (
    SELECT *, lag(value) OVER history AS old_value, row_number() OVER history AS write_no
    FROM task_variable
    WHERE name = 'requestId'
    WINDOW history AS (PARTITION BY task_id ORDER BY id)
)
SELECT id, task_id, row_number() OVER (PARTITION BY task_id ORDER BY id) AS change_no, old_value, value AS new_value,
       modification_date, id = max(id) OVER (PARTITION BY task_id) AS is_last
FROM writes
WHERE write_no > 1 AND old_value IS DISTINCT FROM value
