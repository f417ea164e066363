-- Per monitored visit and loan type: rows of the status snapshot against having waited at 2018-09-04 14:00.
WITH v AS (
    SELECT DISTINCT q.*, e.exited_ts, TIMESTAMP '2018-09-04 14:00:00' AS t FROM queue_history q
    LEFT JOIN queue_exit e ON e.entry_id = q.entry_id AND e.exited_ts IS NOT NULL
    WHERE q.queue_id IN (-3, -4, -10, -31, -14, -152, -206, -147)
      AND q.queue_id IN (SELECT code_id FROM code_list WHERE code_set = 'queue')
), c AS (
    SELECT v.entry_id, CAST(k.type AS BIGINT) AS loan_type_id, v.app_id, v.app_detail_id, v.queue_id, v.entered_ts, v.exited_ts,
           (SELECT count(*) FROM queue_history q JOIN app_detail d ON d.app_id = q.app_id AND d.app_detail_id = q.app_detail_id
            WHERE q.entry_id = v.entry_id AND q.is_current = 1 AND d.save_point_id = 0 AND d.loan_type_id = k.type) AS counted,
           CAST(coalesce(v.entered_ts <= t AND (v.exited_ts > t OR (v.exited_ts IS NULL AND v.is_current = 1)), false)
                AND EXISTS (SELECT 1 FROM app_detail d WHERE d.app_id = v.app_id AND d.app_detail_id = v.app_detail_id
                            AND d.save_point_id = 0 AND d.loan_type_id = k.type) AS BIGINT) AS waiting, t
    FROM v CROSS JOIN (VALUES (1), (2)) k(type)
)
SELECT * EXCLUDE (t), CASE WHEN waiting = 0 AND (entered_ts IS NULL OR entered_ts > t) THEN 'not_entered' WHEN waiting = 0 THEN 'left'
                           WHEN counted = 0 THEN 'not_flagged' ELSE 'repeated' END AS reason
FROM c WHERE counted <> waiting
