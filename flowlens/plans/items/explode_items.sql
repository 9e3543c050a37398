WITH items AS (
    SELECT response_id, CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS pos, unnest(elements) AS item
    FROM {{inventory/readable_responses}}
    WHERE kind = 'items' AND name IS NOT NULL
)
SELECT response_id, pos,
       CASE WHEN json_type(item, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(item ->> '$.id' AS BIGINT) END AS item_id,
       CASE WHEN json_type(item, '$.title') = 'VARCHAR' THEN item ->> '$.title' END AS title,
       CASE WHEN json_type(item, '$.url') = 'VARCHAR' THEN item ->> '$.url' END AS url,
       CASE WHEN json_type(item, '$.pages') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(item ->> '$.pages' AS BIGINT) END AS pages
FROM items
