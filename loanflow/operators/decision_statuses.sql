-- Every live status row whose code is a decision.
SELECT s.app_id, s.app_detail_id, s.save_point_id, s.status_id, c.name, s.last_update_ts
FROM app_status s JOIN code_list c ON c.code_set = 'status' AND c.code_id = s.status_id AND c.type_id = 2
WHERE s.save_point_id = 0
