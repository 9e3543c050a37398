SELECT t.id AS taskId, t.description, epoch_ms(date_trunc('millisecond', a.due_date)) AS dueDate,
       epoch_ms(date_trunc('millisecond', a.last_modification_date)) AS lastModificationDate,
       t.status, t.actual_owner_id AS actualOwner
FROM task t
JOIN audit_task a ON a.task_id = t.id
