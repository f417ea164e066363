-- Complete days of every ended or waiting visit at 2018-09-04 14:00, and the product of the shares that outlasted each length.
WITH v AS (
    SELECT DISTINCT q.*, e.exited_ts, TIMESTAMP '2018-09-04 14:00:00' AS t
    FROM queue_history q LEFT JOIN queue_exit e ON e.entry_id = q.entry_id AND e.exited_ts IS NOT NULL
), l AS (
    SELECT queue_id, exited_ts IS NOT NULL AND exited_ts <= t AS over,
           CAST((epoch_us(least(coalesce(exited_ts, t), t)) - epoch_us(entered_ts)) // 86400000000 AS INTEGER) AS days
    FROM v WHERE entered_ts <= t AND (exited_ts >= entered_ts OR (exited_ts IS NULL AND is_current = 1))
), d AS (
    SELECT e.queue_id, e.days, (SELECT count(*) FROM l WHERE l.queue_id = e.queue_id AND l.days >= e.days) AS at_risk, count(*) AS ended
    FROM l e WHERE over GROUP BY e.queue_id, e.days
)
SELECT *, (SELECT product(1 - b.ended / b.at_risk) FROM d b WHERE b.queue_id = d.queue_id AND b.days <= d.days) AS share_waiting FROM d
