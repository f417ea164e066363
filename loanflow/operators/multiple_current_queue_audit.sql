-- Details with two or more distinct current visit rows, with their sorted distinct queue ids.
WITH c AS (SELECT DISTINCT * FROM queue_history WHERE is_current = 1)
SELECT app_id, app_detail_id, CAST(count(*) AS BIGINT) AS current_visits, list(DISTINCT queue_id ORDER BY queue_id) AS queue_ids
FROM c GROUP BY app_id, app_detail_id HAVING count(*) >= 2
