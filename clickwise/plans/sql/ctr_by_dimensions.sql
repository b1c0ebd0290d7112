-- Click-through rate for every subset of three raw dimensions.
SELECT concat_ws(',', CASE WHEN GROUPING(segment) = 0 THEN 'segment' END,
                 CASE WHEN GROUPING(device_type) = 0 THEN 'device_type' END,
                 CASE WHEN GROUPING(site_category) = 0 THEN 'site_category' END) AS grouped_by,
       segment, device_type, site_category,
       count(*) AS impressions, count(is_clicked) AS labelled,
       count(*) FILTER (WHERE is_clicked = 1) AS clicks,
       CASE WHEN count(is_clicked) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE is_clicked = 1)) / count(is_clicked) END AS ctr
FROM impressions
GROUP BY CUBE (segment, device_type, site_category)
