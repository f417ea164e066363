-- Latest window day before 2018-09-04 that is not a weekend or an active holiday.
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
SELECT max(day) AS previous_day, CAST(DATE '2018-09-04' - max(day) AS INTEGER) AS offset_days
FROM spine
WHERE day < DATE '2018-09-04' AND day NOT IN (SELECT day FROM nbd WHERE day IS NOT NULL)
