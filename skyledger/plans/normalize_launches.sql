SELECT id, name, date_utc, CAST(success AS INTEGER) AS success, rocket, payloads[1] AS payload_id,
       launchpad, details, flight_number, fetch_id, fetched_at
FROM launch_feed
