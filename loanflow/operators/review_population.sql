-- Live small-business start rows since 2018-04-01 that visited known queue -228 or ask over 100000.
WITH st AS (
    SELECT d.app_id, d.app_detail_id, d.save_point_id, d.loan_type_id, d.account_number,
           CASE WHEN coalesce(a.entry_completed_ts, a.received_ts) >= d.creation_ts
                THEN coalesce(a.entry_completed_ts, a.received_ts) ELSE d.creation_ts END AS start_ts
    FROM app_detail d LEFT JOIN app_dates a ON a.app_id = d.app_id
    WHERE d.save_point_id = 0
), x AS (
    SELECT st.*,
           (SELECT count(*) FROM queue_history q
            WHERE q.app_id = st.app_id AND q.app_detail_id = st.app_detail_id AND q.queue_id = -228
              AND EXISTS (SELECT 1 FROM code_list c WHERE c.code_set = 'queue' AND c.code_id = q.queue_id)) AS visits,
           (SELECT CAST(sum(coalesce(r.amount, 0)) AS DECIMAL(28, 2)) FROM requested_amount r
            WHERE r.app_id = st.app_id AND r.app_detail_id = st.app_detail_id AND r.save_point_id = st.save_point_id) AS amount
    FROM st
)
SELECT app_id, app_detail_id, start_ts, CAST(visits AS BIGINT) AS visits, amount, account_number
FROM x
WHERE loan_type_id = 2 AND start_ts >= TIMESTAMP '2018-04-01 00:00:00' AND (visits > 0 OR amount > 100000)
