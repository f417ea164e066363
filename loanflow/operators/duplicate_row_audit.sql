-- Rows, distinct rows and extra copies of each audited extract.
SELECT 'app_detail' AS table_name, CAST((SELECT count(*) FROM app_detail) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM app_detail)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM app_detail) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_detail)) AS BIGINT) AS extra_copies
UNION ALL
SELECT 'app_dates' AS table_name, CAST((SELECT count(*) FROM app_dates) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM app_dates)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM app_dates) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_dates)) AS BIGINT) AS extra_copies
UNION ALL
SELECT 'queue_history' AS table_name, CAST((SELECT count(*) FROM queue_history) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM queue_history)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM queue_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM queue_history)) AS BIGINT) AS extra_copies
UNION ALL
SELECT 'app_status' AS table_name, CAST((SELECT count(*) FROM app_status) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM app_status)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM app_status) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_status)) AS BIGINT) AS extra_copies
UNION ALL
SELECT 'custom_field' AS table_name, CAST((SELECT count(*) FROM custom_field) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM custom_field)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM custom_field) - (SELECT count(*) FROM (SELECT DISTINCT * FROM custom_field)) AS BIGINT) AS extra_copies
UNION ALL
SELECT 'requested_amount' AS table_name, CAST((SELECT count(*) FROM requested_amount) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM requested_amount)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM requested_amount) - (SELECT count(*) FROM (SELECT DISTINCT * FROM requested_amount)) AS BIGINT) AS extra_copies
UNION ALL
SELECT 'document_request' AS table_name, CAST((SELECT count(*) FROM document_request) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM document_request)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM document_request) - (SELECT count(*) FROM (SELECT DISTINCT * FROM document_request)) AS BIGINT) AS extra_copies
UNION ALL
SELECT 'app_party' AS table_name, CAST((SELECT count(*) FROM app_party) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM app_party)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM app_party) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_party)) AS BIGINT) AS extra_copies
UNION ALL
SELECT 'stipulation' AS table_name, CAST((SELECT count(*) FROM stipulation) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM stipulation)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM stipulation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stipulation)) AS BIGINT) AS extra_copies
UNION ALL
SELECT 'holiday' AS table_name, CAST((SELECT count(*) FROM holiday) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM holiday)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM holiday) - (SELECT count(*) FROM (SELECT DISTINCT * FROM holiday)) AS BIGINT) AS extra_copies
