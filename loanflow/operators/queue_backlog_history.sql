-- Every day from 2016-01-01 to 2018-09-04 at 14:00 paired with each monitored visit that waited then, and counted.
WITH days AS (
    SELECT CAST(g AS DATE) AS day, g + INTERVAL 14 HOUR AS t, year(g - INTERVAL 2 MONTH) AS first_year
    FROM generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2018-09-04', INTERVAL 1 DAY) s(g)
), hol AS (
    SELECT DISTINCT CASE WHEN begin_ts IS NOT NULL THEN CAST(begin_ts AS DATE)
                ELSE CAST(try_strptime(CAST(year_num AS VARCHAR) || '-' || CAST(month_num AS VARCHAR) || '-'
                                       || CAST(day_num AS VARCHAR), '%Y-%m-%d') AS DATE) END AS day
    FROM holiday WHERE is_active = 1
), v AS (
    SELECT DISTINCT q.entry_id, q.app_id, q.app_detail_id, q.is_current, q.entered_ts, e.exited_ts
    FROM queue_history q LEFT JOIN queue_exit e ON e.entry_id = q.entry_id AND e.exited_ts IS NOT NULL
    WHERE q.queue_id IN (-3, -4, -10, -31, -14, -152, -206, -147)
      AND EXISTS (SELECT 1 FROM code_list c WHERE c.code_set = 'queue' AND c.code_id = q.queue_id)
), w AS (
    SELECT d.day, d.t, d.first_year, k.loan_type_id, v.entered_ts
    FROM v JOIN days d ON v.entered_ts <= d.t AND (v.exited_ts > d.t OR (v.exited_ts IS NULL AND v.is_current = 1))
    JOIN (SELECT DISTINCT app_id, app_detail_id, loan_type_id FROM app_detail WHERE save_point_id = 0) k
      ON k.app_id = v.app_id AND k.app_detail_id = v.app_detail_id
), closed AS (
    SELECT first_year, CAST(g AS DATE) AS day,
           sum(CASE WHEN CAST(g AS DATE) IN (SELECT day FROM hol WHERE day IS NOT NULL)
                      OR (isodow(g) > 5 AND year(g) BETWEEN first_year AND first_year + 1) THEN 1 ELSE 0 END)
               OVER (PARTITION BY first_year ORDER BY g) AS upto
    FROM generate_series(TIMESTAMP '1990-01-01', TIMESTAMP '2018-09-04', INTERVAL 1 DAY) s(g),
         (SELECT DISTINCT first_year FROM days)
), aged AS (
    SELECT w.day, loan_type_id, CAST(entered_ts AS DATE) AS entry_day,
           (datediff('second', entered_ts, t) + 43247) // 86400 - (b.upto - a.upto) AS age
    FROM w JOIN closed b ON b.first_year = w.first_year AND b.day = w.day
    JOIN closed a ON a.first_year = w.first_year AND a.day = CAST(entered_ts AS DATE) - 1
)
SELECT d.day, CAST(k.loan_type_id AS BIGINT) AS loan_type_id, count(a.entry_day) AS waiting,
       min(a.entry_day) AS oldest_entry_day, CAST(max(a.age) AS INTEGER) AS max_age
FROM days d CROSS JOIN (VALUES (1), (2)) k(loan_type_id)
LEFT JOIN aged a ON a.day = d.day AND a.loan_type_id = k.loan_type_id
GROUP BY ALL
