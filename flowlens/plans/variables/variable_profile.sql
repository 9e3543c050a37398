WITH writes AS (
    SELECT 'task' AS scope, name, task_id AS holder, value FROM task_variable
    UNION ALL
    SELECT 'process', variable_id, process_instance_id, value FROM variable_log
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY scope, name, value) AS uses FROM writes
)
SELECT scope, name, count(*) AS writes, count(DISTINCT holder) AS holders, count(*) - count(value) AS null_writes,
       count(*) FILTER (regexp_full_match(trim(value, ' '), '-?[0-9]+(\.[0-9]+)?')) AS numeric_writes,
       count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INTEGER) AS max_length,
       first(value ORDER BY uses DESC, value) AS top_value
FROM counted
GROUP BY scope, name
