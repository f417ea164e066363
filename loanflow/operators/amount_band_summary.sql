-- Live details by requested-total band and loan type, with the sum of their totals.
WITH k AS (SELECT DISTINCT app_id, app_detail_id, loan_type_id FROM app_detail WHERE save_point_id = 0),
t AS (
    SELECT app_id, app_detail_id, sum(coalesce(amount, 0)) AS amount FROM requested_amount
    WHERE save_point_id = 0 GROUP BY app_id, app_detail_id
), b AS (
    SELECT k.loan_type_id, t.amount,
           CASE WHEN t.amount IS NULL THEN 'none' WHEN t.amount <= 25000 THEN '<=25k' WHEN t.amount <= 100000 THEN '25k-100k'
                WHEN t.amount <= 500000 THEN '100k-500k' ELSE '>500k' END AS band
    FROM k LEFT JOIN t ON t.app_id = k.app_id AND t.app_detail_id = k.app_detail_id
)
SELECT loan_type_id, band, CAST(count(*) AS BIGINT) AS details, CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS total
FROM b GROUP BY loan_type_id, band
