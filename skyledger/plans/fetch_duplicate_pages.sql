WITH landings AS (
    SELECT response_id, fetch_id, endpoint, page, body,
           first_value(response_id) OVER w AS first_response_id, first_value(body) OVER w AS first_body
    FROM raw_responses WHERE http_status = 200
    WINDOW w AS (PARTITION BY endpoint, fetch_id, page ORDER BY landed_at, response_id)
)
SELECT response_id, fetch_id, endpoint, page, first_response_id, body = first_body AS matches_first
FROM landings WHERE response_id <> first_response_id
