SELECT *
FROM variable_log
WHERE id IN (SELECT max(id) FROM variable_log GROUP BY process_instance_id, variable_id)
