-- Every current visit of a known queue, with the queue name.
SELECT q.app_id, q.app_detail_id, q.queue_id, c.name AS queue_name
FROM queue_history q JOIN code_list c ON c.code_set = 'queue' AND c.code_id = q.queue_id
WHERE q.is_current = 1
