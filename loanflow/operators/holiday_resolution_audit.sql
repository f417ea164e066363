-- Active holiday rows that do not resolve, whose parts name another date, or that fall on a weekend.
WITH h AS (
    SELECT holiday_name, CAST(begin_ts AS DATE) AS b,
           CAST(try_strptime(CAST(year_num AS VARCHAR) || '-' || CAST(month_num AS VARCHAR) || '-'
                             || CAST(day_num AS VARCHAR), '%Y-%m-%d') AS DATE) AS p
    FROM holiday WHERE is_active = 1
), r AS (SELECT holiday_name, b, p, coalesce(b, p) AS day FROM h)
SELECT holiday_name, 'unresolved' AS problem, day FROM r WHERE day IS NULL
UNION ALL
SELECT holiday_name, 'parts_disagree', day FROM r WHERE b IS NOT NULL AND p IS NOT NULL AND p <> b
UNION ALL
SELECT holiday_name, 'on_weekend', day FROM r WHERE dayname(day) IN ('Saturday', 'Sunday')
