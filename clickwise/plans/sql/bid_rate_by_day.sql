-- Fixed-scorer decisions, bids and bid rate per UTC day of arrival.
WITH {valid_requests}, {decisions}
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS total,
       count(*) FILTER (WHERE proba > 5e-2) AS bids,
       round_even(round(1e2 * (count(*) FILTER (WHERE proba > 5e-2)) / greatest(count(*), 1), 10), 1) AS bid_rate,
       avg(proba) AS mean_proba
FROM decisions GROUP BY 1
