-- Share of live details with a non-empty value of each custom field.
WITH k AS (SELECT DISTINCT app_id, app_detail_id FROM app_detail WHERE save_point_id = 0),
f AS (SELECT DISTINCT field_id FROM custom_field),
filled AS (
    SELECT c.field_id, count(DISTINCT (c.app_id, c.app_detail_id)) AS n
    FROM custom_field c JOIN k ON k.app_id = c.app_id AND k.app_detail_id = c.app_detail_id
    WHERE c.field_value IS NOT NULL AND trim(c.field_value) <> '' GROUP BY c.field_id
)
SELECT f.field_id, CAST(coalesce(filled.n, 0) AS BIGINT) AS filled_details,
       CAST(coalesce(filled.n, 0) AS DOUBLE) / (SELECT count(*) FROM k) AS fill_rate
FROM f LEFT JOIN filled ON filled.field_id = f.field_id
