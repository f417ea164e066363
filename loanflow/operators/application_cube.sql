-- Distinct live details and requested amounts for every subset of loan type, product, district and decision.
WITH st AS (
    SELECT d.*, CASE WHEN coalesce(a.entry_completed_ts, a.received_ts) >= d.creation_ts
                     THEN coalesce(a.entry_completed_ts, a.received_ts) ELSE d.creation_ts END AS start_ts
    FROM app_detail d LEFT JOIN app_dates a ON a.app_id = d.app_id WHERE d.save_point_id = 0
), pr AS (
    SELECT DISTINCT st.app_id, st.app_detail_id,
           CASE WHEN p.name NOT IN ('Lock Option HELOC', 'Lock Option HELOC 17') OR p.name IS NULL THEN p.name
                WHEN f.field_value = 'Interest Only' OR (f.field_value IS NULL AND start_ts > TIMESTAMP '2017-08-23') THEN 'Int Only HELOC'
                WHEN f.field_value = 'Principal and Interest' THEN 'P & I HELOC' ELSE 'Lock Option HELOC' END AS product
    FROM st LEFT JOIN code_list p ON p.code_set = 'product' AND p.code_id = st.product_id
    LEFT JOIN custom_field f ON f.app_id = st.app_id AND f.app_detail_id = st.app_detail_id AND f.field_id IN (-977, -890)
), r AS (
    SELECT d.app_id, d.app_detail_id, d.loan_type_id, pr.product, c.name AS district, s.name AS decision,
           coalesce((SELECT sum(amount) FROM requested_amount q WHERE q.app_id = d.app_id AND q.app_detail_id = d.app_detail_id
                     AND q.save_point_id = 0), 0) AS amount
    FROM (SELECT DISTINCT app_id, app_detail_id, loan_type_id FROM app_detail WHERE save_point_id = 0) d
    JOIN pr ON pr.app_id = d.app_id AND pr.app_detail_id = d.app_detail_id
    LEFT JOIN app_dates a ON a.app_id = d.app_id AND a.source_channel_id IS NOT NULL
    LEFT JOIN code_list c ON c.code_set = 'channel' AND c.code_id = a.source_channel_id
    LEFT JOIN (SELECT x.*, k.name FROM app_status x JOIN code_list k ON k.code_set = 'status' AND k.code_id = x.status_id AND k.type_id = 2
               WHERE x.save_point_id = 0) s ON s.app_id = d.app_id AND s.app_detail_id = d.app_detail_id
), once AS (
    SELECT concat_ws(',', CASE WHEN grouping(loan_type_id) = 0 THEN 'loan_type_id' END, CASE WHEN grouping(product) = 0 THEN 'product' END,
                     CASE WHEN grouping(district) = 0 THEN 'district' END, CASE WHEN grouping(decision) = 0 THEN 'decision' END) AS grouped_by,
           app_id, app_detail_id, loan_type_id, product, district, decision, any_value(amount) AS amount
    FROM r GROUP BY app_id, app_detail_id, CUBE (loan_type_id, product, district, decision)
)
SELECT grouped_by, loan_type_id, product, district, decision, count(*) AS details, CAST(sum(amount) AS DECIMAL(38, 2)) AS amount
FROM once GROUP BY grouped_by, loan_type_id, product, district, decision
