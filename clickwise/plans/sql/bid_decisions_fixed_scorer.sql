WITH {valid_requests}, {decisions}
SELECT request_id, received_at, uid, category, proba, proba > 5e-2 AS bid,
       '<div class="ad">Sponsored offer: ' || upper(category) || '</div>' AS adm
FROM decisions
