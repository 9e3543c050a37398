SELECT CAST(row_number() OVER (ORDER BY created_on, id) - 1 AS INTEGER) AS position, *
FROM task
WHERE status IN ('Ready', 'Started') AND priority >= 5
QUALIFY position < 10
