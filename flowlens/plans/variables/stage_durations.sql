WITH stays AS (
    SELECT v.process_id, p.value AS stage,
           CASE WHEN valid_to IS NOT NULL
                THEN greatest(epoch_us(valid_to) - epoch_us(valid_from), 0) / 1e6 END AS length
    FROM {{variables/variable_value_periods}} p
    JOIN variable_log v ON v.id = p.first_id
    WHERE p.variable_id = 'stage' AND p.value IS NOT NULL
)
SELECT process_id, stage, count(length) AS ended_stays, count(*) - count(length) AS open_stays,
       avg(length) AS mean_seconds, median(length) AS median_seconds, max(length) AS max_seconds
FROM stays
GROUP BY process_id, stage
