WITH {valid_requests}, c AS (
  SELECT uid, count(*) AS requests,
         least(1000, 5 + 200 * count(*) FILTER (WHERE category = 'electronics')) AS em,
         least(1000, 5 + 200 * count(*) FILTER (WHERE category = 'automotive')) AS am,
         least(1000, 5 + 10 * count(*) FILTER (WHERE category = 'general')) AS gm
  FROM intents GROUP BY uid
), d AS (
  SELECT requests, CASE WHEN em >= am AND em >= gm THEN 'electronics' WHEN am >= gm THEN 'automotive'
                        ELSE 'general' END AS dominant_category
  FROM c
)
SELECT dominant_category, count(*) AS users, sum(requests) AS requests,
       count(*) / sum(count(*)) OVER () AS share_of_users
FROM d GROUP BY dominant_category
