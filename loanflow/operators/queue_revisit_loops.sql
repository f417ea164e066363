-- Visits to a queue seen earlier but not just before, per detail: count and longest gap in visits.
WITH v AS (SELECT DISTINCT * FROM queue_history WHERE entered_ts IS NOT NULL),
s AS (
    SELECT app_id, app_detail_id, queue_id,
           row_number() OVER (PARTITION BY app_id, app_detail_id ORDER BY entered_ts, entry_id) AS seq
    FROM v
),
r AS (
    SELECT a.app_id, a.app_detail_id, a.seq,
           (SELECT max(b.seq) FROM s b WHERE b.app_id = a.app_id AND b.app_detail_id = a.app_detail_id
                                       AND b.queue_id = a.queue_id AND b.seq < a.seq) AS prev_same
    FROM s a
)
SELECT app_id, app_detail_id, CAST(count(*) AS BIGINT) AS revisits, CAST(max(seq - prev_same - 1) AS BIGINT) AS max_loop
FROM r WHERE prev_same IS NOT NULL AND prev_same < seq - 1
GROUP BY app_id, app_detail_id
