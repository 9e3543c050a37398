WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY container_id ORDER BY id) - 1 AS row_no FROM process_instance WHERE active
)
SELECT container_id, row_no // 1000 AS page, CAST(row_no - page * 1000 AS INTEGER) AS position,
       id AS process_instance_id, process_id, start_date, count(*) OVER (PARTITION BY container_id) AS container_total
FROM numbered
