WITH errors AS (
    SELECT file, line_no, ts, server_id, split_part(message, '''', 2) AS container_id,
           (SELECT max(response_id)
            FROM {{inventory/readable_responses}} r
            WHERE r.kind = 'server' AND r.server_id = h.server_id AND r.fetched_at <= h.ts) AS response_id
    FROM {{logs/log_headers}} h
    WHERE regexp_full_match(message, 'Container ''[^'']*'' is not running here')
)
SELECT *, CASE WHEN response_id IS NULL THEN 'no_listing'
               WHEN EXISTS (FROM {{inventory/flatten_inventory}} c
                            WHERE c.response_id = e.response_id AND c.container_id = e.container_id) THEN 'listed'
               ELSE 'not_listed' END AS verdict
FROM errors e
