-- Every pair of a task and a user who may act on it.
SELECT id AS task_id, actual_owner_id AS user_id FROM task WHERE actual_owner_id IS NOT NULL
UNION
SELECT task_id, entity_id FROM potential_owner
UNION
SELECT o.task_id, m.user_id FROM potential_owner o JOIN membership m ON m.group_id = o.entity_id
