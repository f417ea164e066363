-- Display product of each start row; lock-option HELOCs split by the repayment field.
WITH st AS (
    SELECT d.app_id, d.app_detail_id, d.product_id,
           CASE WHEN coalesce(a.entry_completed_ts, a.received_ts) >= d.creation_ts
                THEN coalesce(a.entry_completed_ts, a.received_ts) ELSE d.creation_ts END AS start_ts
    FROM app_detail d LEFT JOIN app_dates a ON a.app_id = d.app_id
    WHERE d.save_point_id = 0
), r AS (
    SELECT st.app_id, st.app_detail_id, p.name AS short_name, f.field_value AS repayment, st.start_ts
    FROM st
    LEFT JOIN code_list p ON p.code_set = 'product' AND p.code_id = st.product_id
    LEFT JOIN custom_field f ON f.app_id = st.app_id AND f.app_detail_id = st.app_detail_id AND f.field_id IN (-977, -890)
)
SELECT *,
       CASE WHEN short_name IN ('Lock Option HELOC', 'Lock Option HELOC 17') THEN
                CASE WHEN repayment = 'Interest Only' THEN 'Int Only HELOC'
                     WHEN repayment IS NULL AND start_ts > TIMESTAMP '2017-08-23 00:00:00' THEN 'Int Only HELOC'
                     WHEN repayment = 'Principal and Interest' THEN 'P & I HELOC'
                     ELSE 'Lock Option HELOC' END
            ELSE short_name END AS label
FROM r
