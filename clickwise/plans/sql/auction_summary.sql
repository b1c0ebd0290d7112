WITH {valid_requests}, {decisions}
SELECT count(*) AS total, count(*) FILTER (WHERE proba > 5e-2) AS bids,
       round_even(round(1e2 * (count(*) FILTER (WHERE proba > 5e-2)) / greatest(count(*), 1), 10), 1) AS bid_rate
FROM decisions
