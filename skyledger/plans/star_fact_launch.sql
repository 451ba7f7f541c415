-- over the star
SELECT id, name, date_utc, success, rocket, payload_id, launchpad, details, flight_number
FROM fact_launch
