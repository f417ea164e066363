-- Requested amount per detail version with NULL amounts as zero.
SELECT app_id, app_detail_id, save_point_id, CAST(sum(coalesce(amount, 0)) AS DECIMAL(28, 2)) AS amount
FROM requested_amount GROUP BY app_id, app_detail_id, save_point_id
