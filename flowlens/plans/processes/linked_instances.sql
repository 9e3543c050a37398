-- The lowest id spreads from instance to key to instance until nothing changes.
WITH RECURSIVE holdings AS MATERIALIZED (
    SELECT DISTINCT t.process_instance_id AS id, v.name, v.value
    FROM task t
    JOIN {{variables/latest_task_variables}} v ON v.task_id = t.id
    WHERE v.name IN ('requestId', 'facilityId') AND v.value <> ''
      AND t.process_instance_id IN (SELECT id FROM process_instance)
), cases (id, case_id) USING KEY (id) AS (
    SELECT id, id FROM process_instance
    UNION ALL
    SELECT h.id, min(offer.case_id)
    FROM (SELECT name, value, min(case_id) AS case_id FROM cases JOIN holdings USING (id) GROUP BY name, value) offer
    JOIN holdings h USING (name, value)
    JOIN recurring.cases held ON held.id = h.id AND held.case_id > offer.case_id
    GROUP BY h.id
)
SELECT id AS process_instance_id, case_id, count(*) OVER (PARTITION BY case_id) AS case_size,
       bool_or(active) OVER (PARTITION BY case_id) AS case_active
FROM process_instance
JOIN cases USING (id)
