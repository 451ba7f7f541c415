WITH landed AS (
    SELECT fetch_id, 'launches' AS endpoint, fetched_at, landed_at FROM launch_feed
    UNION ALL SELECT fetch_id, 'payloads', fetched_at, landed_at FROM payload_feed
    UNION ALL SELECT fetch_id, 'rockets', fetched_at, landed_at FROM rocket_feed
    UNION ALL SELECT fetch_id, 'launchpads', fetched_at, landed_at FROM launchpad_feed
    UNION ALL SELECT fetch_id, endpoint, fetched_at, landed_at FROM raw_responses
),
fetches AS (
    SELECT fetch_id, min(endpoint) AS endpoint, min(fetched_at) AS fetched_at,
           max(landed_at) AS landed_at
    FROM landed GROUP BY fetch_id
)
SELECT fetch_id, endpoint, fetched_at, landed_at,
       (epoch_us(landed_at) - epoch_us(fetched_at)) / 3600000000.0 AS DelayHours
FROM fetches
WHERE landed_at > fetched_at + INTERVAL 24 HOUR
