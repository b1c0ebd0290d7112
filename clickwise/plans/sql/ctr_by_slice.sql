-- Click-through rate overall, on mobile devices and per raw segment value.
WITH s AS (
  SELECT 'overall' AS slice, CAST(NULL AS VARCHAR) AS slice_value, is_clicked FROM impressions
  UNION ALL
  SELECT 'segment', segment, is_clicked FROM impressions
  UNION ALL
  SELECT 'mobile', 'mobile', is_clicked FROM impressions WHERE lower(device_type) = 'mobile'
)
SELECT slice, slice_value, count(*) AS impressions, count(is_clicked) AS labelled,
       count(*) FILTER (WHERE is_clicked = 1) AS clicks,
       CASE WHEN count(is_clicked) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE is_clicked = 1)) / count(is_clicked) END AS ctr
FROM s
GROUP BY slice, slice_value
