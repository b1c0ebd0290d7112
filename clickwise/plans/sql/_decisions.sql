-- Fixed-scorer decisions from each request's running profile.
running AS (
  SELECT *,
    sum(CASE WHEN category = 'electronics' THEN 1 ELSE 0 END) OVER w AS e,
    sum(CASE WHEN category = 'automotive' THEN 1 ELSE 0 END) OVER w AS a,
    sum(CASE WHEN category = 'general' THEN 1 ELSE 0 END) OVER w AS g
  FROM intents
  WINDOW w AS (PARTITION BY uid ORDER BY received_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), scored AS (
  SELECT *, least(1000, 5 + 200 * e) AS em, least(1000, 5 + 200 * a) AS am, least(1000, 5 + 10 * g) AS gm
  FROM running
), dominant AS (
  SELECT *, CASE WHEN em >= am AND em >= gm THEN 'electronics' WHEN am >= gm THEN 'automotive'
                 ELSE 'general' END AS dominant_category
  FROM scored
), decisions AS (
  SELECT request_id, received_at, uid, dominant_category AS category,
         7e-1 * ((CASE dominant_category WHEN 'electronics' THEN em WHEN 'automotive' THEN am ELSE gm END) / 1e3)
         + 2e-2 * (CASE WHEN hour(ts AT TIME ZONE 'UTC') BETWEEN 17 AND 21 THEN 1 ELSE 0 END) AS proba
  FROM dominant
)
