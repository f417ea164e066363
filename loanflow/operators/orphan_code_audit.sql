-- Codes used in the extracts that their code set does not define, with how many rows use them.
SELECT 'queue_history.queue_id' AS source_column, queue_id AS code, CAST(count(*) AS BIGINT) AS rows FROM queue_history WHERE queue_id IS NOT NULL AND queue_id NOT IN (SELECT code_id FROM code_list WHERE code_set = 'queue') GROUP BY queue_id
UNION ALL
SELECT 'app_status.status_id' AS source_column, status_id AS code, CAST(count(*) AS BIGINT) AS rows FROM app_status WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT code_id FROM code_list WHERE code_set = 'status') GROUP BY status_id
UNION ALL
SELECT 'stipulation.status_id' AS source_column, status_id AS code, CAST(count(*) AS BIGINT) AS rows FROM stipulation WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT code_id FROM code_list WHERE code_set = 'status') GROUP BY status_id
UNION ALL
SELECT 'app_detail.product_id' AS source_column, product_id AS code, CAST(count(*) AS BIGINT) AS rows FROM app_detail WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT code_id FROM code_list WHERE code_set = 'product') GROUP BY product_id
UNION ALL
SELECT 'app_party.party_type_id' AS source_column, party_type_id AS code, CAST(count(*) AS BIGINT) AS rows FROM app_party WHERE party_type_id IS NOT NULL AND party_type_id NOT IN (SELECT code_id FROM code_list WHERE code_set = 'party_type') GROUP BY party_type_id
UNION ALL
SELECT 'company.ownership_type_id' AS source_column, ownership_type_id AS code, CAST(count(*) AS BIGINT) AS rows FROM company WHERE ownership_type_id IS NOT NULL AND ownership_type_id NOT IN (SELECT code_id FROM code_list WHERE code_set = 'ownership_type') GROUP BY ownership_type_id
UNION ALL
SELECT 'app_dates.source_channel_id' AS source_column, source_channel_id AS code, CAST(count(*) AS BIGINT) AS rows FROM app_dates WHERE source_channel_id IS NOT NULL AND source_channel_id NOT IN (SELECT code_id FROM code_list WHERE code_set = 'channel') GROUP BY source_channel_id
