-- CPM times 2.5 in peak hours; missing CPM stays NULL.
SELECT impression_id,
       CASE WHEN isnan(ad_spend_cpm) THEN NULL ELSE ad_spend_cpm END AS ad_spend_cpm,
       CASE WHEN hour_of_day BETWEEN 17 AND 21 THEN 1 ELSE 0 END AS is_peak_hour,
       CASE WHEN isnan(ad_spend_cpm) THEN NULL
            WHEN hour_of_day BETWEEN 17 AND 21 THEN ad_spend_cpm * 2.5e0
            ELSE ad_spend_cpm END AS priced_cpm
FROM impressions
