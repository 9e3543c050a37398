WITH measured AS (
    SELECT 'task' AS table_name, [count(*), count(COLUMNS(*)), sum(length(COLUMNS(*)::VARCHAR))] FROM task
    UNION ALL BY NAME
    SELECT 'audit_task' AS table_name, [count(*), count(COLUMNS(*)), sum(length(COLUMNS(*)::VARCHAR))] FROM audit_task
    UNION ALL BY NAME
    SELECT 'node_instance_log' AS table_name, [count(*), count(COLUMNS(*)), sum(length(COLUMNS(*)::VARCHAR))]
    FROM node_instance_log
    UNION ALL BY NAME
    SELECT 'task_variable' AS table_name, [count(*), count(COLUMNS(*)), sum(length(COLUMNS(*)::VARCHAR))]
    FROM task_variable
    UNION ALL BY NAME
    SELECT 'variable_log' AS table_name, [count(*), count(COLUMNS(*)), sum(length(COLUMNS(*)::VARCHAR))]
    FROM variable_log
    UNION ALL BY NAME
    SELECT 'potential_owner' AS table_name, [count(*), count(COLUMNS(*)), sum(length(COLUMNS(*)::VARCHAR))]
    FROM potential_owner
    UNION ALL BY NAME
    SELECT 'task_event' AS table_name, [count(*), count(COLUMNS(*)), sum(length(COLUMNS(*)::VARCHAR))] FROM task_event
)
SELECT table_name, column_name, CAST(counts[1] AS BIGINT) AS row_count,
       CAST(counts[1] - counts[2] AS BIGINT) AS null_count,
       CASE WHEN data_type = 'VARCHAR' THEN CAST(coalesce(counts[3], 0) AS BIGINT) END AS char_count
FROM (UNPIVOT measured ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE counts)
JOIN information_schema.columns USING (table_name, column_name)
