SELECT h.response_id, h.work_item_id, h.name,
       CASE WHEN h.name IS NOT NULL THEN CAST(len(r.elements) AS INTEGER) END AS no_of_items,
       CASE WHEN h.name IS NULL THEN 'missing_name' WHEN r.response_id IS NULL THEN 'bad_payload' END AS error
FROM http_response h
LEFT JOIN {{inventory/readable_responses}} r ON r.response_id = h.response_id
WHERE h.kind = 'items'
