-- Non-business dates from each entry day up to 2018-09-04, both ends included.
WITH spine AS (
    SELECT CAST(g AS DATE) AS day FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2019-12-31', INTERVAL 1 DAY) t(g)
), hol AS (
    SELECT CASE WHEN begin_ts IS NOT NULL THEN CAST(begin_ts AS DATE)
                ELSE CAST(try_strptime(CAST(year_num AS VARCHAR) || '-' || CAST(month_num AS VARCHAR) || '-'
                                       || CAST(day_num AS VARCHAR), '%Y-%m-%d') AS DATE) END AS day
    FROM holiday WHERE is_active = 1
), nbd AS (
    SELECT day FROM spine WHERE dayname(day) IN ('Saturday', 'Sunday') UNION SELECT day FROM hol
)
SELECT q.entry_id, q.entered_ts,
       CAST((SELECT count(*) FROM nbd n WHERE n.day >= CAST(q.entered_ts AS DATE) AND n.day <= DATE '2018-09-04') AS INTEGER) AS nbd_count
FROM queue_history q
