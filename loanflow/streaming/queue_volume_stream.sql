-- Batch answer of the visit stream: visits and distinct details per queue and entry day.
SELECT queue_id, CAST(entered_ts AS DATE) AS entry_day, CAST(count(*) AS BIGINT) AS visits,
       CAST(count(DISTINCT (app_id, app_detail_id)) AS BIGINT) AS distinct_details
FROM queue_history WHERE entered_ts IS NOT NULL GROUP BY 1, 2
