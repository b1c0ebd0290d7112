WITH {valid_requests}, {decisions}
SELECT request_id, uid, category, em / 1e3 AS electronics, am / 1e3 AS automotive, gm / 1e3 AS general,
       dominant_category
FROM dominant
