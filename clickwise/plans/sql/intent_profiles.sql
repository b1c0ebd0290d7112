WITH {valid_requests}, c AS (
  SELECT uid, count(*) AS requests,
         count(*) FILTER (WHERE category = 'electronics') AS electronics_hits,
         count(*) FILTER (WHERE category = 'automotive') AS automotive_hits,
         count(*) FILTER (WHERE category = 'general') AS general_hits
  FROM intents GROUP BY uid
), s AS (
  SELECT *, least(1000, 5 + 200 * electronics_hits) AS em, least(1000, 5 + 200 * automotive_hits) AS am,
         least(1000, 5 + 10 * general_hits) AS gm
  FROM c
)
SELECT uid, requests, electronics_hits, automotive_hits, general_hits,
       em / 1e3 AS electronics, am / 1e3 AS automotive, gm / 1e3 AS general,
       CASE WHEN em >= am AND em >= gm THEN 'electronics' WHEN am >= gm THEN 'automotive'
            ELSE 'general' END AS dominant_category
FROM s
