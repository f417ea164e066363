-- Every day of the 2018-2019 window with its business flag and the previous business day.
WITH spine AS (
    SELECT CAST(g AS DATE) AS day FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2019-12-31', INTERVAL 1 DAY) t(g)
), hol AS (
    SELECT CASE WHEN begin_ts IS NOT NULL THEN CAST(begin_ts AS DATE)
                ELSE CAST(try_strptime(CAST(year_num AS VARCHAR) || '-' || CAST(month_num AS VARCHAR) || '-'
                                       || CAST(day_num AS VARCHAR), '%Y-%m-%d') AS DATE) END AS day
    FROM holiday WHERE is_active = 1
), nbd AS (
    SELECT day FROM spine WHERE dayname(day) IN ('Saturday', 'Sunday') UNION SELECT day FROM hol
), flagged AS (
    SELECT day, day NOT IN (SELECT day FROM nbd WHERE day IS NOT NULL) AS is_business FROM spine
)
SELECT CAST(row_number() OVER (ORDER BY f.day) AS INTEGER) AS day_id, f.day, dayname(f.day) AS day_name, f.is_business,
       (SELECT max(p.day) FROM flagged p WHERE p.is_business AND p.day < f.day) AS previous_business_day,
       CAST(f.day - (SELECT max(p.day) FROM flagged p WHERE p.is_business AND p.day < f.day) AS INTEGER) AS offset_days
FROM flagged f
