SELECT t.id AS task_id, t.description, task_type, request_id, facility_id, party_id, stage, overview, counter,
       n.sla_due_date, a.due_date, a.last_modification_date, t.status, t.actual_owner_id AS actual_owner,
       potential_owners
FROM task t
JOIN {{variables/with_task_variables}} own ON own.task_id = t.id
JOIN {{variables/with_process_variables}} inherited ON inherited.task_id = t.id
JOIN audit_task a ON a.task_id = t.id
JOIN node_instance_log n ON n.work_item_id = t.work_item_id
LEFT JOIN {{tasks/potential_owners}} o ON o.task_id = t.id
