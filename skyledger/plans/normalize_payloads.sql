SELECT id, name, type, mass_kg, orbit, reference_system, customers[1] AS customer, fetch_id, fetched_at
FROM payload_feed
