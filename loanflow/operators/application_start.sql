-- Derived start of every live detail row, one row per dates row of its application.
SELECT d.app_id, d.app_detail_id, d.save_point_id,
       CASE WHEN coalesce(a.entry_completed_ts, a.received_ts) >= d.creation_ts
            THEN coalesce(a.entry_completed_ts, a.received_ts) ELSE d.creation_ts END AS start_ts
FROM app_detail d LEFT JOIN app_dates a ON a.app_id = d.app_id
WHERE d.save_point_id = 0
