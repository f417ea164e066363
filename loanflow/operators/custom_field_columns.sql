-- One row per distinct detail and combination of the five named custom field values.
WITH k AS (SELECT DISTINCT app_id, app_detail_id FROM app_detail)
SELECT k.app_id, k.app_detail_id, p.field_value AS processor, b.field_value AS beneficial_ownership,
       n.field_value AS paynet, o.field_value AS bdo, l.field_value AS loan_officer
FROM k
LEFT JOIN custom_field p ON p.app_id = k.app_id AND p.app_detail_id = k.app_detail_id AND p.field_id = -38
LEFT JOIN custom_field b ON b.app_id = k.app_id AND b.app_detail_id = k.app_detail_id AND b.field_id = -1030
LEFT JOIN custom_field n ON n.app_id = k.app_id AND n.app_detail_id = k.app_detail_id AND n.field_id = -798
LEFT JOIN custom_field o ON o.app_id = k.app_id AND o.app_detail_id = k.app_detail_id AND o.field_id = -11
LEFT JOIN custom_field l ON l.app_id = k.app_id AND l.app_detail_id = k.app_detail_id AND l.field_id = -15
