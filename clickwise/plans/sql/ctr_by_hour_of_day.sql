-- Click-through rate per reported hour of day.
SELECT hour_of_day,
       CASE WHEN hour_of_day BETWEEN 17 AND 21 THEN 1 ELSE 0 END AS is_peak_hour,
       count(*) AS impressions, count(is_clicked) AS labelled,
       count(*) FILTER (WHERE is_clicked = 1) AS clicks,
       CASE WHEN count(is_clicked) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE is_clicked = 1)) / count(is_clicked) END AS ctr
FROM impressions
GROUP BY hour_of_day
