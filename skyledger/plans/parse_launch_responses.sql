-- over the star
SELECT response_id, fetch_id, fetched_at, record_index, id, name, date_utc, success, rocket,
       payload_id, launchpad, details, flight_number
FROM launch_records
