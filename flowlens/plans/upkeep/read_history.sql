SELECT id, process_instance_id, process_id, variable_id, value, log_date FROM variable_log
