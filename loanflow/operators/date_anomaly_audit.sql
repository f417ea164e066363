-- Counts of impossible or suspicious time orderings (clock 2018-09-04 14:00).
SELECT 'completed_before_created' AS check_name, CAST(count(*) AS BIGINT) AS rows
FROM app_dates a JOIN app_detail d ON d.app_id = a.app_id AND d.save_point_id = 0
WHERE a.entry_completed_ts < d.creation_ts
UNION ALL
SELECT 'received_after_completed', CAST(count(*) AS BIGINT) FROM app_dates WHERE received_ts > entry_completed_ts
UNION ALL
SELECT 'queue_entry_before_creation', CAST(count(*) AS BIGINT)
FROM queue_history q JOIN app_detail d ON d.app_id = q.app_id AND d.app_detail_id = q.app_detail_id AND d.save_point_id = 0
WHERE q.entered_ts < d.creation_ts
UNION ALL
SELECT 'queue_entry_after_as_of', CAST(count(*) AS BIGINT) FROM queue_history WHERE entered_ts > TIMESTAMP '2018-09-04 14:00:00'
UNION ALL
SELECT 'document_completed_before_created', CAST(count(*) AS BIGINT) FROM document_request WHERE completed_ts < creation_ts
