WITH tasks AS (
    SELECT p.process_id, CAST(t.created_on AS DATE) AS opens,
           CASE WHEN c.closed_at IS NOT NULL THEN CAST(greatest(c.closed_at, t.created_on) AS DATE) END AS closes
    FROM task t
    JOIN process_instance p ON p.id = t.process_instance_id
    LEFT JOIN {{events/task_cycle_times}} c ON c.task_id = t.id
), task_days AS (
    SELECT *, CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-06-30', INTERVAL 1 DAY)) AS DATE) AS report_day
    FROM tasks
)
SELECT process_id, report_day, count(*) FILTER (opens = report_day) AS opened,
       count(*) FILTER (closes = report_day) AS closed,
       count(*) FILTER (opens <= report_day AND (closes IS NULL OR closes > report_day)) AS backlog
FROM task_days
GROUP BY process_id, report_day
