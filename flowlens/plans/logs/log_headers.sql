-- The lines that start a record, in their parts.
WITH matched AS (
    SELECT file, line_no,
           regexp_extract(line, '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) ([A-Z]+) +\[([^\]]*)\] \((.*?)\) (.*)$',
                          ['stamp', 'level', 'category', 'thread', 'message']) AS part
    FROM log_line
)
SELECT file, line_no, split_part(file, '/', 1) AS server_id,
       CASE WHEN part.stamp >= '0001' THEN try_strptime(part.stamp, '%Y-%m-%d %H:%M:%S,%g') END AS ts,
       part.level, part.category, part.thread, part.message
FROM matched
WHERE part.stamp <> ''
