-- over the star
SELECT response_id, fetch_id, fetched_at, record_index, id, name, type, mass_kg, orbit,
       reference_system, customer
FROM payload_records
