WITH tasks AS (SELECT id AS task_id, description FROM task)
SELECT 1 AS pattern_no, * FROM tasks WHERE description = 'Assess risk'
UNION ALL SELECT 2, * FROM tasks WHERE starts_with(description, 'Verify')
UNION ALL SELECT 3, * FROM tasks WHERE regexp_full_match(description, 'S.gn offer:.*limit.*', 's')
UNION ALL SELECT 4, * FROM tasks WHERE contains(description, '50%')
UNION ALL SELECT 5, * FROM tasks WHERE contains(description, 'client''s')
