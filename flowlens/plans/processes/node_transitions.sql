WITH moves AS (
    SELECT p.process_id, p.id, s.node_name AS from_node, lead(s.node_name) OVER path AS to_node,
           greatest(epoch_us(lead(s.log_date) OVER path) - epoch_us(s.log_date), 0) / 1e6 AS length
    FROM process_instance p
    JOIN {{processes/instance_steps}} s ON s.process_instance_id = p.id
    WINDOW path AS (PARTITION BY p.id ORDER BY s.id)
)
SELECT process_id, from_node, to_node, count(*) AS transitions, count(DISTINCT id) AS instances,
       avg(length) AS mean_seconds, max(length) AS max_seconds
FROM moves
WHERE to_node IS NOT NULL
GROUP BY ALL
