-- Rounded whole days from each queue entry to the clock 2018-09-04 14:00:00.
WITH s AS (
    SELECT entry_id, entered_ts,
           CAST(epoch(date_trunc('second', TIMESTAMP '2018-09-04 14:00:00')) - epoch(date_trunc('second', entered_ts)) AS BIGINT) AS secs
    FROM queue_history
)
SELECT entry_id, entered_ts, CAST(sign(secs) * ((abs(secs) + 43247) // 86400) AS DECIMAL(7, 0)) AS elapsed_days FROM s
