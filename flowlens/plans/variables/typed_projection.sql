WITH converted AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(value, ' '), '-?[0-9]+(\.[0-9]+)?')
                THEN try_cast(trim(value, ' ') AS DOUBLE) END AS as_number,
           CASE WHEN regexp_full_match(trim(value, ' '), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(trim(value, ' '), '%Y-%m-%d %H:%M:%S') END AS as_date
    FROM {{variables/latest_variable_rows}}
)
SELECT process_instance_id,
       max(as_number) FILTER (variable_id = 'amount') AS amount,
       max(as_number) FILTER (variable_id = 'riskScore') AS risk_score,
       max(as_date) FILTER (variable_id = 'wantedBy' AND year(as_date) > 0) AS wanted_by,
       max(value) FILTER (variable_id = 'channel') AS channel
FROM converted
GROUP BY process_instance_id
