-- Share of probes with a feature row of the same user at most one day older than the probe.
WITH p AS (
  SELECT row_number() OVER () AS rid, user_id, event_timestamp FROM entity_rows
), m AS (
  SELECT p.rid, p.user_id, p.event_timestamp, max(i.ts) AS ft
  FROM p LEFT JOIN impressions i
    ON i.user_id = p.user_id AND i.ts <= p.event_timestamp AND i.ts >= p.event_timestamp - INTERVAL 1 DAY
  GROUP BY p.rid, p.user_id, p.event_timestamp
), g AS (
  SELECT 'all' AS probe_group, * FROM m
  UNION ALL
  SELECT 'anonymous', * FROM m WHERE user_id = 100000
)
SELECT probe_group, count(*) AS probes, count(ft) AS matched, count(ft) / count(*) AS match_rate,
       avg((epoch_us(event_timestamp) - epoch_us(ft)) / 1e6) AS mean_age_s
FROM g GROUP BY probe_group
