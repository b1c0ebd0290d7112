WITH {valid_requests}
SELECT request_id, uid, category FROM intents
