-- Median and 90th percentile (linear interpolation) of whole-second dwell per queue.
WITH v AS (SELECT DISTINCT * FROM queue_history WHERE entered_ts IS NOT NULL),
n AS (
    SELECT queue_id, entered_ts,
           lead(entered_ts) OVER (PARTITION BY app_id, app_detail_id ORDER BY entered_ts, entry_id) AS nxt
    FROM v
), d AS (
    SELECT queue_id, datediff('second', entered_ts, nxt)
               - CASE WHEN extract('microsecond' FROM nxt) % 1000000 < extract('microsecond' FROM entered_ts) % 1000000
                      THEN 1 ELSE 0 END AS secs
    FROM n WHERE nxt IS NOT NULL
)
SELECT queue_id, CAST(count(*) AS BIGINT) AS visits, CAST(quantile_cont(secs, 0.5) AS DOUBLE) AS median_seconds,
       CAST(quantile_cont(secs, 0.9) AS DOUBLE) AS p90_seconds
FROM d GROUP BY queue_id
