SELECT process_instance_id, variable_id, value FROM {{variables/latest_variable_rows}}
