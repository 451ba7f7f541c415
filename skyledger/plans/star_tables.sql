-- The launch star in DuckDB SQL, over the landing tables registered as views
-- under their own names. It defines the CTEs raw_records, launch_deliveries,
-- payload_deliveries, rocket_deliveries, launchpad_deliveries, fact_launch,
-- dim_rocket, dim_payload and dim_launchpad; a query using it follows the
-- last CTE with its own ", name AS (...)" items or its final SELECT.
WITH raw_pages AS (
    SELECT response_id, fetch_id, fetched_at, endpoint, body
    FROM raw_responses
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
raw_elements AS (
    SELECT response_id, fetch_id, fetched_at, endpoint, CAST(i AS INTEGER) AS record_index,
           json_extract(body, '$[' || i || ']') AS j
    FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM raw_pages)
),
raw_records AS (
    SELECT response_id, fetch_id, fetched_at, endpoint, record_index, j,
           json_extract_string(j, '$.id') AS id
    FROM raw_elements
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') = 'VARCHAR'
      AND length(json_extract_string(j, '$.id')) > 0
),
launch_records AS (
    SELECT response_id, fetch_id, fetched_at, record_index, id,
        CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
        CASE WHEN json_type(j, '$.date_utc') = 'VARCHAR' THEN json_extract_string(j, '$.date_utc') END AS date_utc,
        CASE WHEN json_type(j, '$.success') = 'BOOLEAN'
             THEN CAST(CAST(json_extract(j, '$.success') AS BOOLEAN) AS INTEGER) END AS success,
        CASE WHEN json_type(j, '$.rocket') = 'VARCHAR' THEN json_extract_string(j, '$.rocket') END AS rocket,
        CASE WHEN json_type(j, '$.payloads') = 'ARRAY' AND json_type(j, '$.payloads[0]') = 'VARCHAR'
             THEN json_extract_string(j, '$.payloads[0]') END AS payload_id,
        CASE WHEN json_type(j, '$.launchpad') = 'VARCHAR' THEN json_extract_string(j, '$.launchpad') END AS launchpad,
        CASE WHEN json_type(j, '$.details') = 'VARCHAR' THEN json_extract_string(j, '$.details') END AS details,
        CASE WHEN json_type(j, '$.flight_number') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(j, '$.flight_number') AS BIGINT)
             WHEN json_type(j, '$.flight_number') = 'DOUBLE' AND CAST(json_extract(j, '$.flight_number') AS DOUBLE) = floor(CAST(json_extract(j, '$.flight_number') AS DOUBLE))
             THEN CAST(CAST(json_extract(j, '$.flight_number') AS DOUBLE) AS BIGINT) END AS flight_number
    FROM raw_records WHERE endpoint = 'launches'
),
payload_records AS (
    SELECT response_id, fetch_id, fetched_at, record_index, id,
        CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
        CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS type,
        CASE WHEN json_type(j, '$.mass_kg') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract(j, '$.mass_kg') AS DOUBLE) END AS mass_kg,
        CASE WHEN json_type(j, '$.orbit') = 'VARCHAR' THEN json_extract_string(j, '$.orbit') END AS orbit,
        CASE WHEN json_type(j, '$.reference_system') = 'VARCHAR'
             THEN json_extract_string(j, '$.reference_system') END AS reference_system,
        CASE WHEN json_type(j, '$.customers') = 'ARRAY' AND json_type(j, '$.customers[0]') = 'VARCHAR'
             THEN json_extract_string(j, '$.customers[0]') END AS customer
    FROM raw_records WHERE endpoint = 'payloads'
),
rocket_records AS (
    SELECT fetch_id, fetched_at, id,
        CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
        CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS type,
        CASE WHEN json_type(j, '$.stages') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.stages') AS BIGINT) WHEN json_type(j, '$.stages') = 'DOUBLE' AND CAST(json_extract(j, '$.stages') AS DOUBLE) = floor(CAST(json_extract(j, '$.stages') AS DOUBLE)) THEN CAST(CAST(json_extract(j, '$.stages') AS DOUBLE) AS BIGINT) END AS stages,
        CASE WHEN json_type(j, '$.boosters') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.boosters') AS BIGINT) WHEN json_type(j, '$.boosters') = 'DOUBLE' AND CAST(json_extract(j, '$.boosters') AS DOUBLE) = floor(CAST(json_extract(j, '$.boosters') AS DOUBLE)) THEN CAST(CAST(json_extract(j, '$.boosters') AS DOUBLE) AS BIGINT) END AS boosters,
        CASE WHEN json_type(j, '$.cost_per_launch') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(j, '$.cost_per_launch') AS BIGINT)
             WHEN json_type(j, '$.cost_per_launch') = 'DOUBLE' AND CAST(json_extract(j, '$.cost_per_launch') AS DOUBLE) = floor(CAST(json_extract(j, '$.cost_per_launch') AS DOUBLE))
             THEN CAST(CAST(json_extract(j, '$.cost_per_launch') AS DOUBLE) AS BIGINT) END AS cost_per_launch,
        CASE WHEN json_type(j, '$.success_rate_pct') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(j, '$.success_rate_pct') AS BIGINT)
             WHEN json_type(j, '$.success_rate_pct') = 'DOUBLE' AND CAST(json_extract(j, '$.success_rate_pct') AS DOUBLE) = floor(CAST(json_extract(j, '$.success_rate_pct') AS DOUBLE))
             THEN CAST(CAST(json_extract(j, '$.success_rate_pct') AS DOUBLE) AS BIGINT) END AS success_rate_pct,
        CASE WHEN json_type(j, '$.first_flight') = 'VARCHAR' THEN json_extract_string(j, '$.first_flight') END AS first_flight,
        CASE WHEN json_type(j, '$.country') = 'VARCHAR' THEN json_extract_string(j, '$.country') END AS country,
        CASE WHEN json_type(j, '$.company') = 'VARCHAR' THEN json_extract_string(j, '$.company') END AS company
    FROM raw_records WHERE endpoint = 'rockets'
),
launchpad_records AS (
    SELECT fetch_id, fetched_at, id,
        CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
        CASE WHEN json_type(j, '$.region') = 'VARCHAR' THEN json_extract_string(j, '$.region') END AS region,
        CASE WHEN json_type(j, '$.locality') = 'VARCHAR' THEN json_extract_string(j, '$.locality') END AS locality,
        CASE WHEN json_type(j, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract(j, '$.latitude') AS DOUBLE) END AS latitude,
        CASE WHEN json_type(j, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract(j, '$.longitude') AS DOUBLE) END AS longitude,
        CASE WHEN json_type(j, '$.launch_attempts') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(j, '$.launch_attempts') AS BIGINT)
             WHEN json_type(j, '$.launch_attempts') = 'DOUBLE' AND CAST(json_extract(j, '$.launch_attempts') AS DOUBLE) = floor(CAST(json_extract(j, '$.launch_attempts') AS DOUBLE))
             THEN CAST(CAST(json_extract(j, '$.launch_attempts') AS DOUBLE) AS BIGINT) END AS launch_attempts,
        CASE WHEN json_type(j, '$.launch_successes') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(j, '$.launch_successes') AS BIGINT)
             WHEN json_type(j, '$.launch_successes') = 'DOUBLE' AND CAST(json_extract(j, '$.launch_successes') AS DOUBLE) = floor(CAST(json_extract(j, '$.launch_successes') AS DOUBLE))
             THEN CAST(CAST(json_extract(j, '$.launch_successes') AS DOUBLE) AS BIGINT) END AS launch_successes
    FROM raw_records WHERE endpoint = 'launchpads'
),
launch_deliveries AS (
    SELECT id, name, date_utc, CAST(success AS INTEGER) AS success, rocket,
           payloads[1] AS payload_id, launchpad, details, flight_number, fetch_id, fetched_at
    FROM launch_feed
    UNION ALL
    SELECT id, name, date_utc, success, rocket, payload_id, launchpad, details, flight_number,
           fetch_id, fetched_at
    FROM launch_records
),
payload_deliveries AS (
    SELECT id, name, type, mass_kg, orbit, reference_system, customers[1] AS customer,
           fetch_id, fetched_at
    FROM payload_feed
    UNION ALL
    SELECT id, name, type, mass_kg, orbit, reference_system, customer, fetch_id, fetched_at
    FROM payload_records
),
rocket_deliveries AS (
    SELECT id, name, type, stages, boosters, cost_per_launch, success_rate_pct, first_flight,
           country, company, fetch_id, fetched_at
    FROM rocket_feed
    UNION ALL
    SELECT id, name, type, stages, boosters, cost_per_launch, success_rate_pct, first_flight,
           country, company, fetch_id, fetched_at
    FROM rocket_records
),
launchpad_deliveries AS (
    SELECT id, name, region, locality, latitude, longitude, launch_attempts, launch_successes,
           fetch_id, fetched_at
    FROM launchpad_feed
    UNION ALL
    SELECT id, name, region, locality, latitude, longitude, launch_attempts, launch_successes,
           fetch_id, fetched_at
    FROM launchpad_records
),
fact_launch AS (
    SELECT id, name, date_utc, success, rocket, payload_id, launchpad, details, flight_number
    FROM launch_deliveries
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
dim_rocket AS (
    SELECT id, name, type, stages, boosters, cost_per_launch, success_rate_pct, first_flight,
           country, company
    FROM rocket_deliveries
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
dim_payload AS (
    SELECT id, name, type, mass_kg, orbit, reference_system, customer
    FROM payload_deliveries
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
dim_launchpad AS (
    SELECT id, name, region, locality, latitude, longitude, launch_attempts, launch_successes
    FROM launchpad_deliveries
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
