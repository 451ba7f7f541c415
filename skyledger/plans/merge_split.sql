-- Shared by the merge jobs: the launch feed split at 2026-01-01T00:00:00Z,
-- latest normalized row per id on each side. Appended before their SELECT.
WITH normalized AS (
    SELECT id, name, date_utc, CAST(success AS INTEGER) AS success, rocket,
           payloads[1] AS payload_id, launchpad, details, flight_number, fetch_id, fetched_at
    FROM launch_feed
),
target AS (
    SELECT id, name, date_utc, success, rocket, payload_id, launchpad, details, flight_number
    FROM normalized WHERE fetched_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
batch AS (
    SELECT id, name, date_utc, success, rocket, payload_id, launchpad, details, flight_number
    FROM normalized WHERE fetched_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
