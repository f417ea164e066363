-- Reviewed small-business details that lack their form answer, an asked amendment or a stipulation, with their officers.
WITH st AS (
    SELECT d.*, CASE WHEN coalesce(a.entry_completed_ts, a.received_ts) >= d.creation_ts
                     THEN coalesce(a.entry_completed_ts, a.received_ts) ELSE d.creation_ts END AS start_ts
    FROM app_detail d LEFT JOIN app_dates a ON a.app_id = d.app_id WHERE d.save_point_id = 0 AND d.loan_type_id = 2
), p AS (
    SELECT app_id, app_detail_id, min(start_ts) AS started FROM st
    WHERE start_ts >= TIMESTAMP '2018-04-01'
      AND (EXISTS (SELECT 1 FROM queue_history q WHERE q.app_id = st.app_id AND q.app_detail_id = st.app_detail_id AND q.queue_id = -228
                   AND EXISTS (SELECT 1 FROM code_list c WHERE c.code_set = 'queue' AND c.code_id = -228))
           OR (SELECT sum(amount) FROM requested_amount r
               WHERE r.app_id = st.app_id AND r.app_detail_id = st.app_detail_id AND r.save_point_id = 0) > 100000)
    GROUP BY app_id, app_detail_id
), f AS (
    SELECT p.*,
           NOT EXISTS (SELECT 1 FROM custom_field c WHERE c.app_id = p.app_id AND c.app_detail_id = p.app_detail_id
                       AND c.field_id = -1030 AND replace(c.field_value, ' ', '') <> '') AS form_missing,
           coalesce((SELECT count(*) > 0 AND count(completed_ts) = 0 FROM document_request r WHERE r.app_id = p.app_id
                     AND r.app_detail_id = p.app_detail_id AND r.document_id = -79 AND r.save_point_id = 0), false) AS amendment_open,
           EXISTS (SELECT 1 FROM stipulation s JOIN code_list c ON c.code_set = 'status' AND c.code_id = s.status_id AND c.name = 'Open'
                   WHERE s.app_id = p.app_id AND s.app_detail_id = p.app_detail_id AND s.save_point_id = 0
                     AND s.stipulation_id IN (54, 103)) AS stipulation_open
    FROM p
), o AS (
    SELECT app_id, app_detail_id, list_sort(list(DISTINCT first_name || ' ' || last_name)) AS names FROM app_party
    WHERE party_type_id = 20 AND save_point_id = 0 AND first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY ALL
)
SELECT f.*, coalesce(o.names, []) AS servicing_officers
FROM f LEFT JOIN o ON o.app_id = f.app_id AND o.app_detail_id = f.app_detail_id
WHERE form_missing OR amendment_open OR stipulation_open
