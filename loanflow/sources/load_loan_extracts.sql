-- Rows read, kept and quarantined per extract when a NULL in a promised column marks a row bad.
SELECT 'app_detail' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT (app_id IS NULL OR app_detail_id IS NULL OR save_point_id IS NULL)) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE app_id IS NULL OR app_detail_id IS NULL OR save_point_id IS NULL) AS BIGINT) AS rows_quarantined FROM app_detail
UNION ALL
SELECT 'app_dates' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT (app_id IS NULL)) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE app_id IS NULL) AS BIGINT) AS rows_quarantined FROM app_dates
UNION ALL
SELECT 'queue_history' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT (app_id IS NULL OR app_detail_id IS NULL OR entry_id IS NULL OR queue_id IS NULL)) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE app_id IS NULL OR app_detail_id IS NULL OR entry_id IS NULL OR queue_id IS NULL) AS BIGINT) AS rows_quarantined FROM queue_history
UNION ALL
SELECT 'code_list' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT (code_set IS NULL OR code_id IS NULL)) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE code_set IS NULL OR code_id IS NULL) AS BIGINT) AS rows_quarantined FROM code_list
UNION ALL
SELECT 'holiday' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT (holiday_name IS NULL)) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE holiday_name IS NULL) AS BIGINT) AS rows_quarantined FROM holiday
UNION ALL
SELECT 'app_status' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT (app_id IS NULL OR app_detail_id IS NULL OR save_point_id IS NULL)) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE app_id IS NULL OR app_detail_id IS NULL OR save_point_id IS NULL) AS BIGINT) AS rows_quarantined FROM app_status
UNION ALL
SELECT 'custom_field' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT (app_id IS NULL OR app_detail_id IS NULL OR field_id IS NULL)) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE app_id IS NULL OR app_detail_id IS NULL OR field_id IS NULL) AS BIGINT) AS rows_quarantined FROM custom_field
UNION ALL
SELECT 'requested_amount' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT (app_id IS NULL OR app_detail_id IS NULL OR save_point_id IS NULL)) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE app_id IS NULL OR app_detail_id IS NULL OR save_point_id IS NULL) AS BIGINT) AS rows_quarantined FROM requested_amount
UNION ALL
SELECT 'document_request' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT (app_id IS NULL OR app_detail_id IS NULL OR save_point_id IS NULL OR document_request_id IS NULL OR document_id IS NULL OR creation_ts IS NULL)) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE app_id IS NULL OR app_detail_id IS NULL OR save_point_id IS NULL OR document_request_id IS NULL OR document_id IS NULL OR creation_ts IS NULL) AS BIGINT) AS rows_quarantined FROM document_request
UNION ALL
SELECT 'app_party' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT (app_id IS NULL OR party_id IS NULL OR party_type_id IS NULL)) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE app_id IS NULL OR party_id IS NULL OR party_type_id IS NULL) AS BIGINT) AS rows_quarantined FROM app_party
UNION ALL
SELECT 'company' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT (party_id IS NULL OR begin_ts IS NULL)) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE party_id IS NULL OR begin_ts IS NULL) AS BIGINT) AS rows_quarantined FROM company
UNION ALL
SELECT 'stipulation' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT (app_id IS NULL OR app_detail_id IS NULL OR save_point_id IS NULL OR stipulation_id IS NULL)) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE app_id IS NULL OR app_detail_id IS NULL OR save_point_id IS NULL OR stipulation_id IS NULL) AS BIGINT) AS rows_quarantined FROM stipulation
