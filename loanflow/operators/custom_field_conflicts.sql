-- (detail, field) groups with at least two distinct non-NULL values.
SELECT app_id, app_detail_id, field_id, CAST(count(*) AS BIGINT) AS value_rows,
       CAST(count(DISTINCT field_value) AS BIGINT) AS distinct_values,
       CAST(count(DISTINCT lower(trim(field_value))) AS BIGINT) AS trimmed_lower_values
FROM custom_field GROUP BY app_id, app_detail_id, field_id HAVING count(DISTINCT field_value) >= 2
