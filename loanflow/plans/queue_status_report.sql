-- One-row queue status at 2018-09-04 14:00: monitored-queue volumes and ages per loan type, and previous business day intake.
WITH spine AS (
    SELECT CAST(g AS DATE) AS day FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2019-12-31', INTERVAL 1 DAY) t(g)
), hol AS (
    SELECT CASE WHEN begin_ts IS NOT NULL THEN CAST(begin_ts AS DATE)
                ELSE CAST(try_strptime(CAST(year_num AS VARCHAR) || '-' || CAST(month_num AS VARCHAR) || '-'
                                       || CAST(day_num AS VARCHAR), '%Y-%m-%d') AS DATE) END AS day
    FROM holiday WHERE is_active = 1
), nbd AS (
    SELECT day FROM spine WHERE dayname(day) IN ('Saturday', 'Sunday') UNION SELECT day FROM hol
), base AS (
    SELECT q.app_id, q.app_detail_id, q.entry_id, q.queue_id, c.name AS queue_name, d.loan_type_id, d.product_id,
           q.entered_ts, CAST(q.entered_ts AS DATE) AS entry_day,
           CAST(epoch(date_trunc('second', TIMESTAMP '2018-09-04 14:00:00')) - epoch(date_trunc('second', q.entered_ts)) AS BIGINT) AS secs
    FROM queue_history q
    JOIN code_list c ON c.code_set = 'queue' AND c.code_id = q.queue_id
    JOIN app_detail d ON d.app_id = q.app_id AND d.app_detail_id = q.app_detail_id AND d.save_point_id = 0
    WHERE q.is_current = 1 AND q.queue_id IN (-3, -4, -10, -31, -14, -152, -206, -147)
), snap AS (
    SELECT app_id, app_detail_id, entry_id, queue_id, queue_name, loan_type_id, product_id, entered_ts, entry_day,
           CAST(sign(secs) * ((abs(secs) + 43247) // 86400) AS DECIMAL(7, 0)) AS elapsed_days,
           CAST(sign(secs) * ((abs(secs) + 43247) // 86400)
                - (SELECT count(*) FROM nbd n WHERE n.day >= base.entry_day AND n.day <= DATE '2018-09-04') AS INTEGER) AS age
    FROM base
)
, prev AS (
    SELECT max(day) AS p FROM spine WHERE day < DATE '2018-09-04' AND day NOT IN (SELECT day FROM nbd WHERE day IS NOT NULL)
), matches AS (
    SELECT d.loan_type_id, CAST(a.entry_completed_ts AS DATE) AS day
    FROM app_detail d
    JOIN app_dates a ON a.app_id = d.app_id
    JOIN app_status s ON s.app_id = d.app_id AND s.app_detail_id = d.app_detail_id AND s.save_point_id = d.save_point_id
    JOIN code_list c ON c.code_set = 'status' AND c.code_id = s.status_id AND c.type_id = 2
    WHERE d.save_point_id = 0 AND a.entry_completed_ts IS NOT NULL AND c.name NOT IN ('Cancelled', 'Withdrawn')
)
SELECT TIMESTAMP '2018-09-04 10:00:00' AS date,
       CAST((SELECT count(*) FROM snap WHERE loan_type_id = 1 AND product_id IN (138, 139, 140, 141, 168, 170, 172)) AS BIGINT) AS dlc_re_secured,
       CAST((SELECT count(*) FROM snap WHERE loan_type_id = 1 AND product_id NOT IN (138, 139, 140, 141, 168, 170, 172)) AS BIGINT) AS dlc_quick_loans_cc,
       CAST((SELECT count(*) FROM snap WHERE loan_type_id = 1) AS BIGINT) AS dlc_total_apps,
       (SELECT min(entry_day) FROM snap WHERE loan_type_id = 1) AS dlc_oldest_app,
       (SELECT max(age) FROM snap WHERE loan_type_id = 1) AS dlc_oldest_in_queue,
       CAST((SELECT count(*) FROM snap WHERE loan_type_id = 2 AND product_id IN (112, 113, 115, 122)) AS BIGINT) AS sblc_re_secured,
       CAST((SELECT count(*) FROM snap WHERE loan_type_id = 2 AND product_id NOT IN (112, 113, 115, 122)) AS BIGINT) AS sblc_non_re,
       CAST((SELECT count(*) FROM snap WHERE loan_type_id = 2) AS BIGINT) AS sblc_total_apps,
       (SELECT min(entry_day) FROM snap WHERE loan_type_id = 2) AS sblc_oldest_app,
       (SELECT max(age) FROM snap WHERE loan_type_id = 2) AS sblc_oldest_in_queue,
       CAST((SELECT count(*) FROM matches WHERE loan_type_id = 1 AND day = (SELECT p FROM prev)) AS BIGINT) AS dlc_total_apps_previous_day,
       CAST((SELECT count(*) FROM matches WHERE loan_type_id = 2 AND day = (SELECT p FROM prev)) AS BIGINT) AS sblc_total_apps_previous_day,
       strftime((SELECT p FROM prev), '%Y-%m-%d') AS previous_business_day
