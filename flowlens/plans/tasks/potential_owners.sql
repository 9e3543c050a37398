SELECT task_id, string_agg(entity_id, ', ' ORDER BY entity_id) AS potential_owners
FROM potential_owner
GROUP BY task_id
