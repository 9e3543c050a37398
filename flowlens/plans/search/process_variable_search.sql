SELECT CAST(row_number() OVER (ORDER BY process_instance_id DESC, id) - 1 AS INTEGER) AS position,
       process_instance_id, process_id, id, variable_id, value
FROM {{variables/latest_variable_rows}}
WHERE process_instance_id > 9
QUALIFY position < 10
