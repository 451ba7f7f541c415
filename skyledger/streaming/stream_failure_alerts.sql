SELECT id, name, rocket, fetch_id, fetched_at, landed_at
FROM launch_feed
WHERE success = false
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, fetched_at, fetch_id) = 1
