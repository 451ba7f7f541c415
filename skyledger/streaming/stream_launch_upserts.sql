SELECT id, name, date_utc, CAST(success AS INTEGER) AS success, rocket, payloads[1] AS payload_id,
       launchpad, details, flight_number
FROM launch_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
