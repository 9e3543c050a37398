WITH paths AS (
    SELECT p.id, p.process_id, coalesce(string_agg(s.node_name, ' > ' ORDER BY s.id), '') AS path
    FROM process_instance p
    LEFT JOIN {{processes/instance_steps}} s ON s.process_instance_id = p.id
    WHERE NOT p.active
    GROUP BY p.id, p.process_id
)
SELECT process_id, path, count(*) AS instances, count(*) / sum(count(*)) OVER (PARTITION BY process_id) AS share,
       min(id) AS example_instance_id
FROM paths
GROUP BY process_id, path
