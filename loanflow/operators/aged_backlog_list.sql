-- Snapshot rows older than 10 business days.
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
SELECT app_id, app_detail_id, entry_id, queue_name, loan_type_id, entered_ts, age FROM snap WHERE age > 10
