-- Distinct dated events of all extracts; a position counts the application's earlier events.
WITH visits AS (
    SELECT q.*, c.name FROM queue_history q LEFT JOIN code_list c ON c.code_set = 'queue' AND c.code_id = q.queue_id
), docs AS (
    SELECT * FROM document_request WHERE save_point_id = 0
), e AS (
    SELECT app_id, app_detail_id, creation_ts AS event_ts, 'created' AS event_type, CAST(NULL AS VARCHAR) AS label
    FROM app_detail WHERE save_point_id = 0
    UNION SELECT app_id, NULL, received_ts, 'received', NULL FROM app_dates
    UNION SELECT app_id, NULL, entry_completed_ts, 'entry_completed', NULL FROM app_dates
    UNION SELECT app_id, app_detail_id, entered_ts, 'queue_entered', name FROM visits
    UNION SELECT app_id, app_detail_id, x.exited_ts, 'queue_left', name FROM visits v JOIN queue_exit x ON x.entry_id = v.entry_id
    UNION SELECT s.app_id, s.app_detail_id, s.last_update_ts, 'status', c.name
    FROM app_status s LEFT JOIN code_list c ON c.code_set = 'status' AND c.code_id = s.status_id WHERE s.save_point_id = 0
    UNION SELECT app_id, app_detail_id, creation_ts, 'document_requested', CAST(document_id AS VARCHAR) FROM docs
    UNION SELECT app_id, app_detail_id, completed_ts, 'document_completed', CAST(document_id AS VARCHAR) FROM docs
    UNION SELECT app_id, NULL, last_update_ts, 'note', note_entry FROM app_note
)
SELECT *, rank() OVER (PARTITION BY app_id ORDER BY event_ts) AS position FROM e WHERE event_ts IS NOT NULL
