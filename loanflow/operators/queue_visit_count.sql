-- Visits of each distinct detail to queue -228 (if the queue is known), 0 when none.
WITH k AS (SELECT DISTINCT app_id, app_detail_id FROM app_detail)
SELECT k.app_id, k.app_detail_id,
       CAST((SELECT count(*) FROM queue_history q
             WHERE q.app_id = k.app_id AND q.app_detail_id = k.app_detail_id AND q.queue_id IN (-228)
               AND EXISTS (SELECT 1 FROM code_list c WHERE c.code_set = 'queue' AND c.code_id = q.queue_id)) AS BIGINT) AS visits
FROM k
