-- The first entry of each visit to a named step.
SELECT *
FROM node_instance_log
WHERE type = 0 AND node_name IS NOT NULL
QUALIFY id = min(id) OVER (PARTITION BY process_instance_id, node_instance_id)
