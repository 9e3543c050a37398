WITH RECURSIVE descent (id, root_id, depth) AS (
    SELECT id, id, 0 FROM process_instance WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM process_instance)
    UNION ALL
    SELECT child.id, d.root_id, d.depth + 1 FROM descent d JOIN process_instance child ON child.parent_id = d.id
), families AS (
    SELECT root_id, count(*) AS family_size, count(*) FILTER (active) AS family_active
    FROM descent
    JOIN process_instance USING (id)
    GROUP BY root_id
)
SELECT id AS process_instance_id, root_id, depth, family_size, family_active
FROM process_instance
LEFT JOIN descent USING (id)
LEFT JOIN families USING (root_id)
