-- Open reviewed stipulations (54, 103 with status named exactly Open) per distinct detail version.
WITH k AS (SELECT DISTINCT app_id, app_detail_id, save_point_id FROM app_detail),
n AS (
    SELECT k.*, (SELECT count(*) FROM stipulation s JOIN code_list c ON c.code_set = 'status' AND c.code_id = s.status_id
                 WHERE s.app_id = k.app_id AND s.app_detail_id = k.app_detail_id AND s.save_point_id = k.save_point_id
                   AND s.stipulation_id IN (54, 103) AND c.name = 'Open') AS open_count
    FROM k
)
SELECT app_id, app_detail_id, save_point_id, CAST(open_count AS BIGINT) AS open_count,
       CASE WHEN open_count > 0 THEN 'Open' ELSE 'Satisfied' END AS label
FROM n
