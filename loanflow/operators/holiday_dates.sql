-- Active holiday rows resolved to one date each (begin date first, else the parts).
SELECT holiday_name,
       CASE WHEN begin_ts IS NOT NULL THEN CAST(begin_ts AS DATE)
            ELSE CAST(try_strptime(CAST(year_num AS VARCHAR) || '-' || CAST(month_num AS VARCHAR) || '-'
                                   || CAST(day_num AS VARCHAR), '%Y-%m-%d') AS DATE) END AS day
FROM holiday
WHERE is_active = 1
