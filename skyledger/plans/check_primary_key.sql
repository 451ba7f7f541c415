-- over the star
, versions AS (
    SELECT 'launches' AS collection, fetch_id, id,
           md5(to_json(struct_pack(id, name, date_utc, date_unix, date_precision, upcoming, success,
               rocket, payloads, launchpad, details, flight_number, fairings, failures, cores,
               fetch_id, fetched_at))) AS v FROM launch_feed
    UNION ALL
    SELECT 'payloads', fetch_id, id,
           md5(to_json(struct_pack(id, name, type, reused, launch, customers, nationalities,
               manufacturers, mass_kg, mass_lbs, orbit, reference_system, regime, orbit_params,
               fetch_id, fetched_at))) FROM payload_feed
    UNION ALL
    SELECT 'rockets', fetch_id, id,
           md5(to_json(struct_pack(id, name, type, active, stages, boosters, cost_per_launch,
               success_rate_pct, first_flight, country, company, height, mass, engines,
               description, fetch_id, fetched_at))) FROM rocket_feed
    UNION ALL
    SELECT 'launchpads', fetch_id, id,
           md5(to_json(struct_pack(id, name, full_name, status, locality, region, timezone,
               latitude, longitude, launch_attempts, launch_successes, rockets, details,
               fetch_id, fetched_at))) FROM launchpad_feed
    UNION ALL
    SELECT endpoint, fetch_id, id, md5(CAST(j AS VARCHAR)) FROM raw_records
)
SELECT collection, fetch_id, id, count(DISTINCT v) AS records
FROM versions GROUP BY collection, fetch_id, id
HAVING id IS NULL OR count(DISTINCT v) > 1
