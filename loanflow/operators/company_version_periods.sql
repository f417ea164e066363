-- Consecutive company versions with equal values, joined to periods by counting the changes before them.
WITH v AS (
    SELECT *, row_number() OVER w > 1 AND trade_name IS NOT DISTINCT FROM lag(trade_name) OVER w
              AND ownership_type_id IS NOT DISTINCT FROM lag(ownership_type_id) OVER w AS same
    FROM company WINDOW w AS (PARTITION BY party_id ORDER BY begin_ts)
), g AS (SELECT *, count(*) FILTER (NOT same) OVER (PARTITION BY party_id ORDER BY begin_ts) AS period FROM v
), p AS (
    SELECT party_id, period, min(begin_ts) AS valid_from, any_value(trade_name) AS trade_name,
           any_value(ownership_type_id) AS ownership_type_id, count(*) AS versions
    FROM g GROUP BY party_id, period
)
SELECT party_id, valid_from, (SELECT min(n.valid_from) FROM p n WHERE n.party_id = p.party_id AND n.period > p.period) AS valid_to,
       trade_name, ownership_type_id,
       (SELECT min(b.valid_from) FROM p b WHERE b.party_id = p.party_id AND b.period <= p.period
          AND NOT EXISTS (SELECT 1 FROM p x WHERE x.party_id = p.party_id AND x.period BETWEEN b.period AND p.period
                          AND x.ownership_type_id IS DISTINCT FROM p.ownership_type_id)) AS ownership_since, versions
FROM p
