-- Window business days between creation and entry completion of every live detail and dates row.
WITH spine AS (
    SELECT CAST(g AS DATE) AS day FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2019-12-31', INTERVAL 1 DAY) t(g)
), hol AS (
    SELECT CASE WHEN begin_ts IS NOT NULL THEN CAST(begin_ts AS DATE)
                ELSE CAST(try_strptime(CAST(year_num AS VARCHAR) || '-' || CAST(month_num AS VARCHAR) || '-'
                                       || CAST(day_num AS VARCHAR), '%Y-%m-%d') AS DATE) END AS day
    FROM holiday WHERE is_active = 1
), nbd AS (
    SELECT day FROM spine WHERE dayname(day) IN ('Saturday', 'Sunday') UNION SELECT day FROM hol
), bd AS (
    SELECT day FROM spine WHERE day NOT IN (SELECT day FROM nbd WHERE day IS NOT NULL)
), r AS (
    SELECT d.app_id, d.app_detail_id, d.creation_ts, a.entry_completed_ts,
           CAST(d.creation_ts AS DATE) AS c, CAST(a.entry_completed_ts AS DATE) AS e
    FROM app_detail d JOIN app_dates a ON a.app_id = d.app_id
    WHERE d.save_point_id = 0
)
SELECT app_id, app_detail_id, creation_ts, entry_completed_ts,
       CAST(CASE WHEN c IS NULL OR e IS NULL THEN NULL
                 WHEN e >= c THEN (SELECT count(*) FROM bd WHERE bd.day > r.c AND bd.day <= r.e)
                 ELSE -(SELECT count(*) FROM bd WHERE bd.day > r.e AND bd.day <= r.c) END AS INTEGER) AS days
FROM r
