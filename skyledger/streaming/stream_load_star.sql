-- over the star
, landings AS (
    SELECT 'rockets' AS collection, id, landed_at FROM rocket_feed
    UNION ALL SELECT 'payloads', id, landed_at FROM payload_feed
    UNION ALL SELECT 'launchpads', id, landed_at FROM launchpad_feed
    UNION ALL
    SELECT r.endpoint, r.id, p.landed_at FROM raw_records r JOIN raw_responses p USING (response_id)
),
first_landed AS (SELECT collection, id, min(landed_at) AS landed_at FROM landings GROUP BY ALL),
latest AS (
    SELECT * FROM (
        SELECT id, fetched_at, fetch_id, rocket, payloads[1] AS payload_id, launchpad, landed_at
        FROM launch_feed
        UNION ALL
        SELECT l.id, l.fetched_at, l.fetch_id, l.rocket, l.payload_id, l.launchpad, p.landed_at
        FROM launch_records l JOIN raw_responses p USING (response_id))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, landed_at) = 1
)
SELECT l.id AS launch_id, l.fetch_id, l.landed_at,
       CASE WHEN (l.rocket IS NULL OR r.id IS NOT NULL) AND (l.payload_id IS NULL OR p.id IS NOT NULL)
                 AND (l.launchpad IS NULL OR s.id IS NOT NULL)
            THEN greatest(l.landed_at, r.landed_at, p.landed_at, s.landed_at) END AS ready_at
FROM latest l
LEFT JOIN first_landed r ON r.collection = 'rockets' AND r.id = l.rocket
LEFT JOIN first_landed p ON p.collection = 'payloads' AND p.id = l.payload_id
LEFT JOIN first_landed s ON s.collection = 'launchpads' AND s.id = l.launchpad
