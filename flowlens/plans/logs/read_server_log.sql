SELECT l.file, min(l.line_no) AS line_no, split_part(l.file, '/', 1) AS server_id, h.ts, h.level, h.category, h.thread,
       string_agg(if(l.line_no = h.line_no, h.message, l.line), chr(10) ORDER BY l.line_no) AS message,
       count(*) AS line_count
FROM log_line l
ASOF LEFT JOIN {{logs/log_headers}} h ON h.file = l.file AND l.line_no >= h.line_no
GROUP BY l.file, h.line_no, h.ts, h.level, h.category, h.thread
