WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY process_instance_id, variable_id ORDER BY id)
              - row_number() OVER (PARTITION BY process_instance_id, variable_id, value ORDER BY id) AS island
    FROM variable_log
), periods AS (
    SELECT min(id) AS first_id, process_instance_id, variable_id, value, arg_min(log_date, id) AS valid_from,
           count(*) AS writes
    FROM islands
    GROUP BY process_instance_id, variable_id, value, island
)
SELECT first_id, process_instance_id, variable_id, value, valid_from,
       lead(valid_from) OVER (PARTITION BY process_instance_id, variable_id ORDER BY first_id) AS valid_to, writes
FROM periods
