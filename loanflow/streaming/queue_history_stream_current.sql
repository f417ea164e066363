-- Batch answer of the current-queue stream: distinct current visits of known queues.
SELECT DISTINCT q.app_id, q.app_detail_id, q.entry_id, q.queue_id, c.name AS queue_name, q.entered_ts
FROM queue_history q JOIN code_list c ON c.code_set = 'queue' AND c.code_id = q.queue_id
WHERE q.is_current = 1
