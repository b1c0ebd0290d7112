WITH {valid_requests}, {decisions}
SELECT CAST(row_number() OVER (ORDER BY received_at DESC, request_id DESC) AS INTEGER) AS position,
       request_id, received_at, uid, category, proba, proba > 5e-2 AS bid
FROM decisions
ORDER BY received_at DESC, request_id DESC
LIMIT 15
