-- For each timed start row and applicant party: the company version in force at the start.
WITH st AS (
    SELECT d.app_id, d.app_detail_id,
           CASE WHEN coalesce(a.entry_completed_ts, a.received_ts) >= d.creation_ts
                THEN coalesce(a.entry_completed_ts, a.received_ts) ELSE d.creation_ts END AS start_ts
    FROM app_detail d LEFT JOIN app_dates a ON a.app_id = d.app_id
    WHERE d.save_point_id = 0
), pr AS (
    SELECT st.app_id, st.app_detail_id, p.party_id, st.start_ts, p.company_begin_ts AS named_begin_ts,
           (SELECT max(c.begin_ts) FROM company c WHERE c.party_id = p.party_id AND c.begin_ts <= st.start_ts) AS asof_begin_ts
    FROM st JOIN app_party p ON p.app_id = st.app_id AND p.party_type_id = 1
    WHERE st.start_ts IS NOT NULL
)
SELECT pr.*, (SELECT c.trade_name FROM company c WHERE c.party_id = pr.party_id AND c.begin_ts = pr.asof_begin_ts) AS asof_trade_name,
       coalesce(pr.asof_begin_ts = pr.named_begin_ts, false) AS is_same
FROM pr
