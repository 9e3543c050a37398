WITH offers AS (
    SELECT DISTINCT o.entity_id, t.id, t.status, t.created_on,
           (SELECT max(due_date) FROM audit_task a WHERE a.task_id = t.id) AS due_date
    FROM potential_owner o
    JOIN task t ON t.id = o.task_id
    WHERE t.status IN ('Ready', 'Started')
)
SELECT entity_id, count(*) FILTER (status = 'Ready') AS ready, count(*) FILTER (status = 'Started') AS started,
       count(*) FILTER (due_date < TIMESTAMP '2023-07-01') AS overdue, min(created_on) AS oldest_created_on,
       (SELECT count(DISTINCT user_id) FROM membership WHERE group_id = entity_id) AS members
FROM offers
GROUP BY entity_id
