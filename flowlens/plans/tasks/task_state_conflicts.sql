WITH outcomes (type, status) AS (
    VALUES ('ACTIVATED', 'Ready'), ('RELEASED', 'Ready'), ('STARTED', 'Started'),
           ('COMPLETED', 'Completed'), ('SKIPPED', 'Skipped'), ('ABORTED', 'Aborted')
), evidence AS (
    SELECT t.id AS task_id, t.status,
           (SELECT o.status FROM task_event e JOIN outcomes o USING (type)
            WHERE e.task_id = t.id ORDER BY e.id DESC LIMIT 1) AS event_status,
           (SELECT max(n.type = 1) FROM node_instance_log n WHERE n.work_item_id = t.work_item_id) AS step_left,
           (SELECT p.active FROM process_instance p WHERE p.id = t.process_instance_id) AS instance_active,
           t.status IN ('Completed', 'Skipped', 'Aborted') AS closed
    FROM task t
)
SELECT * EXCLUDE (closed),
       coalesce(if(status = 'Suspended', event_status NOT IN ('Ready', 'Started'), event_status <> status), false)
           AS event_conflict,
       coalesce(if(closed, NOT step_left, step_left), false) AS step_conflict,
       coalesce(NOT closed AND NOT instance_active, false) AS instance_conflict
FROM evidence
WHERE event_conflict OR step_conflict OR instance_conflict
