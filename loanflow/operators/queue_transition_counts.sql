-- Moves between consecutive distinct timed visits of a detail, per (from, to) queue pair.
WITH v AS (SELECT DISTINCT * FROM queue_history WHERE entered_ts IS NOT NULL),
p AS (
    SELECT app_id, app_detail_id, queue_id AS from_queue_id,
           lead(queue_id) OVER (PARTITION BY app_id, app_detail_id ORDER BY entered_ts, entry_id) AS to_queue_id
    FROM v
)
SELECT from_queue_id, to_queue_id, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT (app_id, app_detail_id)) AS BIGINT) AS distinct_details
FROM p WHERE to_queue_id IS NOT NULL GROUP BY from_queue_id, to_queue_id
