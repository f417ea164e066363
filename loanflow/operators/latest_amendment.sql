-- Completed live amendments at the latest completion time of their detail, ties kept.
WITH a AS (
    SELECT app_id, app_detail_id, document_request_id, completed_ts FROM document_request
    WHERE document_id = -79 AND save_point_id = 0 AND completed_ts IS NOT NULL
)
SELECT * FROM a
WHERE completed_ts = (SELECT max(b.completed_ts) FROM a b WHERE b.app_id = a.app_id AND b.app_detail_id = a.app_detail_id)
