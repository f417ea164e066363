-- Servicing officers of live details with "first last" names (NULL if a part is NULL).
SELECT app_id, app_detail_id, party_id, first_name || ' ' || last_name AS officer_name
FROM app_party WHERE party_type_id = 20 AND save_point_id = 0
