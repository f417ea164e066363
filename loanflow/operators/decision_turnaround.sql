-- Business days counted one by one from each detail's first start to its first decision, then ranked per month and loan type.
WITH hol AS (
    SELECT DISTINCT CASE WHEN begin_ts IS NOT NULL THEN CAST(begin_ts AS DATE)
                ELSE CAST(try_strptime(CAST(year_num AS VARCHAR) || '-' || CAST(month_num AS VARCHAR) || '-'
                                       || CAST(day_num AS VARCHAR), '%Y-%m-%d') AS DATE) END AS day
    FROM holiday WHERE is_active = 1
), s AS (
    SELECT d.app_id, d.app_detail_id,
           min(CASE WHEN coalesce(a.entry_completed_ts, a.received_ts) >= d.creation_ts
                    THEN coalesce(a.entry_completed_ts, a.received_ts) ELSE d.creation_ts END) AS started
    FROM app_detail d LEFT JOIN app_dates a ON a.app_id = d.app_id WHERE d.save_point_id = 0 GROUP BY ALL
), c AS (
    SELECT t.app_id, t.app_detail_id,
           min(CASE WHEN k.name IN ('Aprvd. Rejected by Applicant', 'Counteroffer Rejected by Applicant')
                    THEN t.last_update_ts - INTERVAL 45 DAY ELSE t.last_update_ts END) AS decided
    FROM app_status t JOIN code_list k ON k.code_set = 'status' AND k.code_id = t.status_id AND k.type_id = 2
    WHERE t.save_point_id = 0 GROUP BY ALL
), business AS (
    SELECT CAST(g AS DATE) AS day FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2030-01-01', INTERVAL 1 DAY) q(g)
    WHERE isodow(g) < 6 AND CAST(g AS DATE) NOT IN (SELECT day FROM hol WHERE day IS NOT NULL)
), r AS (
    SELECT strftime(decided, '%b %Y') AS decision_month, loan_type_id,
           (SELECT count(*) FROM business b WHERE b.day > CAST(started AS DATE) AND b.day <= CAST(decided AS DATE)) AS days
    FROM s JOIN c USING (app_id, app_detail_id)
    JOIN (SELECT DISTINCT app_id, app_detail_id, loan_type_id FROM app_detail
          WHERE save_point_id = 0 AND loan_type_id IN (1, 2)) USING (app_id, app_detail_id)
    WHERE started IS NOT NULL AND decided IS NOT NULL
)
SELECT decision_month, loan_type_id, count(*) AS details, CAST(quantile_disc(days, 0.5) AS INTEGER) AS median_days,
       CAST(quantile_disc(days, 0.9) AS INTEGER) AS p90_days
FROM r GROUP BY ALL
