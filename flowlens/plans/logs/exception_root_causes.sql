WITH problems AS (
    SELECT *, coalesce(
        regexp_extract_all(message, '\nCaused by: ([^:\n]*)', 1)[-1],
        nullif(regexp_extract(split_part(message, chr(10), 1), '[A-Za-z0-9_.$]*(Exception|Error)'), '')
    ) AS root_cause
    FROM {{logs/read_server_log}}
    WHERE level IN ('WARN', 'ERROR', 'FATAL')
)
SELECT root_cause, category, count(*) AS records, count(DISTINCT server_id) AS servers, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM problems
WHERE root_cause IS NOT NULL
GROUP BY root_cause, category
