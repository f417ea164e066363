-- Reporting month of each decision; applicant rejections move back 45 days.
WITH d AS (
    SELECT s.app_id, s.app_detail_id, s.status_id, c.name,
           CASE WHEN c.name IN ('Aprvd. Rejected by Applicant', 'Counteroffer Rejected by Applicant')
                THEN s.last_update_ts - INTERVAL 45 DAY ELSE s.last_update_ts END AS adjusted_ts
    FROM app_status s JOIN code_list c ON c.code_set = 'status' AND c.code_id = s.status_id AND c.type_id = 2
    WHERE s.save_point_id = 0
)
SELECT *, strftime(adjusted_ts, '%b %Y') AS month_label FROM d
