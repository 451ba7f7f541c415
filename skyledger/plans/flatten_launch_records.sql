SELECT id, name, date_utc, date_unix, date_precision, upcoming, success, rocket, payloads, launchpad,
       details, flight_number, fairings.reusable AS fairings_reusable,
       fairings.recovery_attempt AS fairings_recovery_attempt,
       fairings.recovered AS fairings_recovered, failures, cores, fetch_id, fetched_at, landed_at
FROM launch_feed
