-- Intake of every window business day before 2018-09-04, for loan types 1 and 2.
WITH spine AS (
    SELECT CAST(g AS DATE) AS day FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2019-12-31', INTERVAL 1 DAY) t(g)
), hol AS (
    SELECT CASE WHEN begin_ts IS NOT NULL THEN CAST(begin_ts AS DATE)
                ELSE CAST(try_strptime(CAST(year_num AS VARCHAR) || '-' || CAST(month_num AS VARCHAR) || '-'
                                       || CAST(day_num AS VARCHAR), '%Y-%m-%d') AS DATE) END AS day
    FROM holiday WHERE is_active = 1
), nbd AS (
    SELECT day FROM spine WHERE dayname(day) IN ('Saturday', 'Sunday') UNION SELECT day FROM hol
), prev AS (
    SELECT max(day) AS p FROM spine WHERE day < DATE '2018-09-04' AND day NOT IN (SELECT day FROM nbd WHERE day IS NOT NULL)
), matches AS (
    SELECT d.loan_type_id, CAST(a.entry_completed_ts AS DATE) AS day
    FROM app_detail d
    JOIN app_dates a ON a.app_id = d.app_id
    JOIN app_status s ON s.app_id = d.app_id AND s.app_detail_id = d.app_detail_id AND s.save_point_id = d.save_point_id
    JOIN code_list c ON c.code_set = 'status' AND c.code_id = s.status_id AND c.type_id = 2
    WHERE d.save_point_id = 0 AND a.entry_completed_ts IS NOT NULL AND c.name NOT IN ('Cancelled', 'Withdrawn')
)
SELECT b.day, CAST(t.loan_type_id AS BIGINT) AS loan_type_id,
       CAST((SELECT count(*) FROM matches m WHERE m.loan_type_id = t.loan_type_id AND m.day = b.day) AS BIGINT) AS intake
FROM (SELECT day FROM spine WHERE day < DATE '2018-09-04' AND day NOT IN (SELECT day FROM nbd WHERE day IS NOT NULL)) b,
     (VALUES (1), (2)) t(loan_type_id)
