-- Queue successions, with any visits in between, that at least a fifth of the details with timed visits contain.
WITH RECURSIVE v AS (SELECT DISTINCT * FROM queue_history WHERE entered_ts IS NOT NULL),
s AS (
    SELECT app_id, app_detail_id, queue_id,
           row_number() OVER (PARTITION BY app_id, app_detail_id ORDER BY entered_ts, entry_id) AS place
    FROM v
),
p AS (
    SELECT DISTINCT app_id, app_detail_id, CAST([] AS BIGINT[]) AS path, CAST(0 AS BIGINT) AS place FROM v
    UNION ALL
    SELECT app_id, app_detail_id, path, place
    FROM (
        SELECT *, count(*) OVER (PARTITION BY path) AS details
        FROM (
            SELECT p.app_id, p.app_detail_id, list_append(p.path, s.queue_id) AS path, min(s.place) AS place
            FROM p JOIN s ON s.app_id = p.app_id AND s.app_detail_id = p.app_detail_id AND s.place > p.place
            GROUP BY 1, 2, 3
        )
    )
    WHERE 100 * details >= 20 * (SELECT count(*) FROM (SELECT DISTINCT app_id, app_detail_id FROM v))
)
SELECT path, count(*) AS details FROM p WHERE len(path) >= 2 GROUP BY path
