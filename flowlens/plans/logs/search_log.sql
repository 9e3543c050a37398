SELECT file, line_no, ts, level, category,
       try_cast(regexp_extract(message, 'task ([0-9]+)', 1) AS BIGINT) AS task_id,
       nullif(regexp_extract(message, 'of container ([^ \n]+)', 1), '') AS container_id,
       nullif(regexp_extract(message, '[A-Za-z0-9_.$]*Exception'), '') AS exception_class
FROM {{logs/read_server_log}}
WHERE level IS NOT NULL AND (contains(category, 'TaskResource') OR contains(message, 'Exception'))
