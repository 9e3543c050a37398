SELECT CAST(row_number() OVER (ORDER BY end_date DESC NULLS LAST, id) - 11 AS INTEGER) AS position, *
FROM process_instance
QUALIFY position BETWEEN 0 AND 9
