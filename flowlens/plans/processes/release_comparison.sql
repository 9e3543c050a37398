WITH releases AS (
    SELECT container_id,
           if(contains(container_id, '_'), array_to_string(string_split(container_id, '_')[:-2], '_'), container_id)
               AS artifact_id,
           count(*) AS instances,
           avg(CAST(EXISTS (FROM task t WHERE t.process_instance_id = p.id AND t.status = 'Aborted') AS INTEGER))
               AS abort_rate,
           avg((epoch_us(end_date) - epoch_us(start_date)) / 1e6) FILTER (NOT active AND end_date >= start_date)
               AS mean_run_seconds,
           min(start_date) AS first_start
    FROM process_instance p
    GROUP BY container_id
)
SELECT * EXCLUDE (first_start), lag(container_id) OVER rollout AS previous_container_id,
       lag(abort_rate) OVER rollout AS previous_abort_rate,
       lag(mean_run_seconds) OVER rollout AS previous_mean_run_seconds
FROM releases
WINDOW rollout AS (PARTITION BY artifact_id ORDER BY first_start, container_id)
