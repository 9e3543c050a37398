WITH openings AS (
    SELECT task_id, min(log_time) FILTER (type = 'ACTIVATED') AS activated_at,
           min(log_time) FILTER (type = 'STARTED') AS started_at, count(DISTINCT id) FILTER (type = 'STARTED') AS starts
    FROM task_event
    GROUP BY task_id
), closings AS (
    SELECT task_id, log_time AS closed_at, type AS closed_as, user_id AS closed_by
    FROM task_event
    WHERE type IN ('COMPLETED', 'SKIPPED', 'ABORTED')
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY log_time, id) = 1
)
SELECT task_id, activated_at, started_at, closed_at, closed_as, closed_by,
       epoch_us(started_at) - epoch_us(activated_at) AS wait_micros,
       epoch_us(closed_at) - epoch_us(started_at) AS work_micros, starts
FROM openings
LEFT JOIN closings USING (task_id)
