-- One-row profile of the impressions a feature build reads.
WITH m AS (
  SELECT quantile_disc(v, 0.5) AS median_cpm
  FROM (SELECT CASE WHEN isnan(ad_spend_cpm) THEN NULL ELSE ad_spend_cpm END AS v FROM impressions)
)
SELECT count(*) AS row_count,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE is_clicked = 1) AS clicks,
       count(*) FILTER (WHERE is_clicked IS NULL) AS unlabelled,
       count(*) FILTER (WHERE ad_spend_cpm IS NULL OR isnan(ad_spend_cpm)) AS missing_cpm,
       any_value(m.median_cpm) AS median_cpm,
       count(*) FILTER (WHERE hour_of_day BETWEEN 17 AND 21) AS peak_rows,
       count(*) FILTER (WHERE lower(device_type) = 'mobile') AS mobile_rows,
       count(*) FILTER (WHERE site_category = 'shopping') AS shopping_rows,
       count(*) FILTER (WHERE segment = 'electronics') AS electronics_rows,
       count(*) FILTER (WHERE segment = 'automotive') AS automotive_rows
FROM impressions, m
