-- Each distinct timed visit with the next entry time of its detail and the whole seconds between.
WITH v AS (SELECT DISTINCT * FROM queue_history WHERE entered_ts IS NOT NULL),
n AS (
    SELECT app_id, app_detail_id, entry_id, queue_id, entered_ts,
           lead(entered_ts) OVER (PARTITION BY app_id, app_detail_id ORDER BY entered_ts, entry_id) AS next_entered_ts
    FROM v
)
SELECT *, CAST(datediff('second', entered_ts, next_entered_ts)
               - CASE WHEN extract('microsecond' FROM next_entered_ts) % 1000000 < extract('microsecond' FROM entered_ts) % 1000000
                      THEN 1 ELSE 0 END AS BIGINT) AS dwell_seconds
FROM n
