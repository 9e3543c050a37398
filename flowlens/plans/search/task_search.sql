SELECT CAST(row_number() OVER newest - 1 AS INTEGER) AS position,
       * REPLACE (CASE WHEN regexp_full_match(trim(counter, ' '), '-?[0-9]+(\.[0-9]+)?')
                       THEN try_cast(counter AS DOUBLE) END AS counter)
FROM {{tasks/task_view}}
WHERE request_id = '1' OR facility_id = '2' OR party_id = '3'
WINDOW newest AS (
    ORDER BY last_modification_date DESC NULLS LAST, task_id, sla_due_date NULLS LAST, due_date NULLS LAST
)
QUALIFY position < 10
