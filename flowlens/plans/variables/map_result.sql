SELECT process_instance_id, last(process_id ORDER BY id) AS process_id, max(id) AS last_id,
       list(struct_pack(name := variable_id, value := value) ORDER BY variable_id) AS variables
FROM {{variables/latest_variable_rows}}
GROUP BY process_instance_id
