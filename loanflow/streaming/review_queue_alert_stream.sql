-- Batch answer of the review alert stream: first -228 entry of each live small-business detail.
SELECT q.app_id, q.app_detail_id, min(q.entered_ts) AS first_entered_ts
FROM queue_history q
WHERE q.queue_id = -228
  AND EXISTS (SELECT 1 FROM app_detail d WHERE d.app_id = q.app_id AND d.app_detail_id = q.app_detail_id
                                          AND d.save_point_id = 0 AND d.loan_type_id = 2)
GROUP BY q.app_id, q.app_detail_id
