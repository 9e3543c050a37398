WITH counters AS (
    SELECT process_instance_id, try_cast(value AS DOUBLE) AS counter
    FROM {{variables/latest_variable_rows}}
    WHERE variable_id = 'count' AND regexp_full_match(trim(value, ' '), '-?[0-9]+(\.[0-9]+)?')
)
SELECT 'EQUALS' AS operator, * FROM counters WHERE counter = 9
UNION ALL SELECT 'NOT_EQUALS', * FROM counters WHERE counter <> 9
UNION ALL SELECT 'GREATER_THAN', * FROM counters WHERE counter > 9
UNION ALL SELECT 'GREATER_OR_EQUAL', * FROM counters WHERE counter >= 9
UNION ALL SELECT 'LESS_THAN', * FROM counters WHERE counter < 9
UNION ALL SELECT 'LESS_OR_EQUAL', * FROM counters WHERE counter <= 9
