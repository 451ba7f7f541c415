-- over the star
SELECT f.id AS launch_id, 'rocket' AS ref_column, f.rocket AS ref_value
FROM fact_launch f WHERE f.rocket IS NOT NULL AND f.rocket NOT IN (SELECT id FROM dim_rocket)
UNION ALL
SELECT f.id, 'payload_id', f.payload_id
FROM fact_launch f WHERE f.payload_id IS NOT NULL AND f.payload_id NOT IN (SELECT id FROM dim_payload)
UNION ALL
SELECT f.id, 'launchpad', f.launchpad
FROM fact_launch f WHERE f.launchpad IS NOT NULL AND f.launchpad NOT IN (SELECT id FROM dim_launchpad)
