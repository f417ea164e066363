-- Beneficial-ownership review list: small-business starts since 2018-04-01 that visited known queue -228
-- or ask over 100000, extended (without de-duplication) by every matching enrichment row.
WITH st AS (
    SELECT d.app_id, d.app_detail_id,
           CASE WHEN coalesce(a.entry_completed_ts, a.received_ts) >= d.creation_ts
                THEN coalesce(a.entry_completed_ts, a.received_ts) ELSE d.creation_ts END AS start_ts
    FROM app_detail d LEFT JOIN app_dates a ON a.app_id = d.app_id
    WHERE d.save_point_id = 0
), again AS (
    SELECT d.app_id, d.app_detail_id FROM app_detail d LEFT JOIN app_dates a ON a.app_id = d.app_id WHERE d.save_point_id = 0
), base AS (
    SELECT d.*,
           (SELECT count(*) FROM queue_history q
            WHERE q.app_id = d.app_id AND q.app_detail_id = d.app_detail_id AND q.queue_id = -228
              AND EXISTS (SELECT 1 FROM code_list c WHERE c.code_set = 'queue' AND c.code_id = q.queue_id)) AS visits,
           (SELECT CAST(sum(coalesce(r.amount, 0)) AS DECIMAL(28, 2)) FROM requested_amount r
            WHERE r.app_id = d.app_id AND r.app_detail_id = d.app_detail_id AND r.save_point_id = 0) AS amount
    FROM app_detail d WHERE d.save_point_id = 0 AND d.loan_type_id = 2
), popf AS (
    SELECT b.app_id, b.app_detail_id, b.account_number, b.amount, st.start_ts,
           CASE WHEN p.name IN ('Lock Option HELOC', 'Lock Option HELOC 17') THEN
                    CASE WHEN f.field_value = 'Interest Only' THEN 'Int Only HELOC'
                         WHEN f.field_value IS NULL AND st.start_ts > TIMESTAMP '2017-08-23 00:00:00' THEN 'Int Only HELOC'
                         WHEN f.field_value = 'Principal and Interest' THEN 'P & I HELOC'
                         ELSE 'Lock Option HELOC' END
                ELSE p.name END AS label
    FROM base b
    JOIN st ON st.app_id = b.app_id AND st.app_detail_id = b.app_detail_id
    JOIN again ON again.app_id = b.app_id AND again.app_detail_id = b.app_detail_id
    LEFT JOIN code_list p ON p.code_set = 'product' AND p.code_id = b.product_id
    LEFT JOIN custom_field f ON f.app_id = b.app_id AND f.app_detail_id = b.app_detail_id AND f.field_id IN (-977, -890)
    WHERE st.start_ts >= TIMESTAMP '2018-04-01 00:00:00' AND (b.visits > 0 OR b.amount > 100000)
), dec AS (
    SELECT s.app_id, s.app_detail_id, s.last_update_ts, c.name
    FROM app_status s JOIN code_list c ON c.code_set = 'status' AND c.code_id = s.status_id AND c.type_id = 2
    WHERE s.save_point_id = 0
), wf AS (
    SELECT s.app_id, s.app_detail_id, c.name
    FROM app_status s JOIN code_list c ON c.code_set = 'status' AND c.code_id = s.status_id AND c.type_id = 1
    WHERE s.save_point_id = 0
), am AS (
    SELECT app_id, app_detail_id, completed_ts FROM document_request a
    WHERE document_id = -79 AND save_point_id = 0 AND completed_ts IS NOT NULL
      AND completed_ts = (SELECT max(b.completed_ts) FROM document_request b
                          WHERE b.app_id = a.app_id AND b.app_detail_id = a.app_detail_id AND b.document_id = -79
                            AND b.save_point_id = 0)
), so AS (
    SELECT app_id, app_detail_id, first_name || ' ' || last_name AS officer
    FROM app_party WHERE party_type_id = 20 AND save_point_id = 0
), cq AS (
    SELECT q.app_id, q.app_detail_id, c.name
    FROM queue_history q JOIN code_list c ON c.code_set = 'queue' AND c.code_id = q.queue_id
    WHERE q.is_current = 1
), stp AS (
    SELECT k.app_id, k.app_detail_id,
           CASE WHEN EXISTS (SELECT 1 FROM stipulation s JOIN code_list c ON c.code_set = 'status' AND c.code_id = s.status_id
                             WHERE s.app_id = k.app_id AND s.app_detail_id = k.app_detail_id AND s.save_point_id = 0
                               AND s.stipulation_id IN (54, 103) AND c.name = 'Open')
                THEN 'Open' ELSE 'Satisfied' END AS label
    FROM (SELECT DISTINCT app_id, app_detail_id FROM app_detail WHERE save_point_id = 0) k
), co AS (
    SELECT p.app_id, c.trade_name, o.name AS ownership_type_name
    FROM app_party p
    JOIN code_list t ON t.code_set = 'party_type' AND t.code_id = p.party_type_id AND t.is_applicant = 1
    JOIN company c ON c.party_id = p.party_id AND c.begin_ts = p.company_begin_ts
    LEFT JOIN code_list o ON o.code_set = 'ownership_type' AND o.code_id = c.ownership_type_id
    WHERE p.party_type_id = 1
), dis AS (
    SELECT a.app_id, c.name AS district
    FROM app_dates a LEFT JOIN code_list c ON c.code_set = 'channel' AND c.code_id = a.source_channel_id
    WHERE a.source_channel_id IS NOT NULL
)
SELECT p.app_id, p.app_detail_id, p.start_ts AS app_date, co.trade_name, co.ownership_type_name AS company_ownership_type_name,
       am.completed_ts AS amendment_completed_date, dec.last_update_ts AS decision_status_date,
       dec.name AS decision_status_name, p.label AS product_short_name, p.amount AS amount_requested,
       f798.field_value AS paynet, so.officer AS servicing_officer, f38.field_value AS processor_name,
       f1030.field_value AS beneficial_ownership_form_question, cq.name AS current_queue, dis.district,
       stp.label AS stips54_103, f11.field_value AS bdo, f15.field_value AS loan_officer,
       wf.name AS work_flow_status_name, p.account_number
FROM popf p
JOIN dec ON dec.app_id = p.app_id AND dec.app_detail_id = p.app_detail_id
LEFT JOIN wf ON wf.app_id = p.app_id AND wf.app_detail_id = p.app_detail_id
LEFT JOIN am ON am.app_id = p.app_id AND am.app_detail_id = p.app_detail_id
LEFT JOIN so ON so.app_id = p.app_id AND so.app_detail_id = p.app_detail_id
LEFT JOIN cq ON cq.app_id = p.app_id AND cq.app_detail_id = p.app_detail_id
LEFT JOIN stp ON stp.app_id = p.app_id AND stp.app_detail_id = p.app_detail_id
LEFT JOIN custom_field f798 ON f798.app_id = p.app_id AND f798.app_detail_id = p.app_detail_id AND f798.field_id = -798
LEFT JOIN custom_field f38 ON f38.app_id = p.app_id AND f38.app_detail_id = p.app_detail_id AND f38.field_id = -38
LEFT JOIN custom_field f1030 ON f1030.app_id = p.app_id AND f1030.app_detail_id = p.app_detail_id AND f1030.field_id = -1030
LEFT JOIN custom_field f11 ON f11.app_id = p.app_id AND f11.app_detail_id = p.app_detail_id AND f11.field_id = -11
LEFT JOIN custom_field f15 ON f15.app_id = p.app_id AND f15.app_detail_id = p.app_detail_id AND f15.field_id = -15
LEFT JOIN co ON co.app_id = p.app_id
LEFT JOIN dis ON dis.app_id = p.app_id
