SELECT t.id AS task_id, t.status, v.task_type, v.request_id, v.facility_id, v.party_id, v.overview
FROM task t
LEFT JOIN {{variables/variables_to_columns}} v ON v.task_id = t.id
