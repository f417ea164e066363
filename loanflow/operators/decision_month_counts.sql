-- Decisions and distinct details per reporting month and decision name.
WITH d AS (
    SELECT s.app_id, s.app_detail_id, c.name,
           CASE WHEN c.name IN ('Aprvd. Rejected by Applicant', 'Counteroffer Rejected by Applicant')
                THEN s.last_update_ts - INTERVAL 45 DAY ELSE s.last_update_ts END AS adjusted_ts
    FROM app_status s JOIN code_list c ON c.code_set = 'status' AND c.code_id = s.status_id AND c.type_id = 2
    WHERE s.save_point_id = 0
)
SELECT strftime(adjusted_ts, '%b %Y') AS month_label, name, CAST(count(*) AS BIGINT) AS decisions,
       CAST(count(DISTINCT (app_id, app_detail_id)) AS BIGINT) AS details
FROM d WHERE adjusted_ts IS NOT NULL GROUP BY 1, 2
