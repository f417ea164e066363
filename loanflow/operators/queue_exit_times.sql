-- Complete seconds between entry and recorded exit of each visit, and whether its detail entered a queue after it.
WITH v AS (SELECT DISTINCT * FROM queue_history WHERE entered_ts IS NOT NULL),
n AS (
    SELECT *, lead(entry_id) OVER (PARTITION BY app_id, app_detail_id ORDER BY entered_ts, entry_id) AS following FROM v
)
SELECT n.entry_id, app_id, app_detail_id, queue_id, entered_ts, e.exited_ts,
       CASE WHEN e.exited_ts >= entered_ts
            THEN CAST((epoch_us(e.exited_ts) - epoch_us(entered_ts)) // 1000000 AS BIGINT) END AS stay_seconds,
       following IS NOT NULL AS has_next_entry
FROM n JOIN (SELECT DISTINCT * FROM queue_exit WHERE exited_ts IS NOT NULL) e ON e.entry_id = n.entry_id
