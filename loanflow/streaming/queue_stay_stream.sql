-- Finished stays per queue and exit day over both whole tables.
SELECT queue_id, CAST(exited_ts AS DATE) AS exit_day, count(*) AS stays, CAST(sum(seconds) AS BIGINT) AS total_seconds,
       max(seconds) AS longest_seconds
FROM (
    SELECT DISTINCT q.entry_id, q.queue_id, e.exited_ts, (epoch_us(e.exited_ts) - epoch_us(q.entered_ts)) // 1000000 AS seconds
    FROM queue_history q JOIN queue_exit e ON e.entry_id = q.entry_id AND e.exited_ts >= q.entered_ts
)
GROUP BY ALL
