-- Lower median of the non-missing CPM values and their count.
WITH v AS (
  SELECT CASE WHEN isnan(ad_spend_cpm) THEN NULL ELSE ad_spend_cpm END AS v FROM impressions
)
SELECT quantile_disc(v, 0.5) AS median_cpm, count(v) AS n_values FROM v
