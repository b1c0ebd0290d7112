-- Metrics of the known click probability over labelled impressions; AUC counts ties half.
WITH s AS (
  SELECT is_clicked AS y,
         7e-1 * historical_user_ctr + 2e-2 * (CASE WHEN hour_of_day BETWEEN 17 AND 21 THEN 1 ELSE 0 END) AS p
  FROM impressions WHERE is_clicked IS NOT NULL AND historical_user_ctr IS NOT NULL
), g AS (
  SELECT p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM s GROUP BY p
), c AS (
  SELECT *, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM g
), auc AS (
  SELECT CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
              ELSE sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS roc_auc
  FROM c
), m AS (
  SELECT count(*) AS row_count,
         avg(CASE WHEN (CASE WHEN p > 5e-1 THEN 1 ELSE 0 END) = y THEN 1e0 ELSE 0e0 END) AS accuracy,
         avg(-(y * ln(least(greatest(p, 1e-15), 1 - 1e-15))
               + (1 - y) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))) AS log_loss,
         count(*) FILTER (WHERE p > 5e-1 AND y = 1) AS tp,
         count(*) FILTER (WHERE p > 5e-1 AND y = 0) AS fp,
         count(*) FILTER (WHERE p <= 5e-1 AND y = 1) AS fn
  FROM s
), pr AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0e0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0e0 ELSE tp / (tp + fn) END AS recall
  FROM m
)
SELECT row_count, accuracy, roc_auc, log_loss, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0e0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr, auc
