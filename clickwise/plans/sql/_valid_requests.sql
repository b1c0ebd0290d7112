-- Valid bid requests, one per id, with requester hash and query category.
valid AS (
  SELECT DISTINCT request_id, ts, received_at,
         json_extract_string(body, '$.email') AS email,
         json_extract_string(body, '$.query') AS query
  FROM bid_requests
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.email') = 'VARCHAR' AND json_type(body, '$.query') = 'VARCHAR'
), intents AS (
  SELECT request_id, ts, received_at, sha256(email) AS uid,
         CASE WHEN contains(lower(query), 'phone') OR contains(lower(query), 'laptop')
                   OR contains(lower(query), 'macbook') THEN 'electronics'
              WHEN contains(lower(query), 'car') OR contains(lower(query), 'tesla')
                   OR contains(lower(query), 'tires') THEN 'automotive'
              ELSE 'general' END AS category
  FROM valid
)
