-- over the star
SELECT 'rocket' AS dimension, id, name FROM dim_rocket r
WHERE NOT EXISTS (SELECT 1 FROM fact_launch f WHERE f.rocket = r.id)
UNION ALL
SELECT 'payload', id, name FROM dim_payload p
WHERE NOT EXISTS (SELECT 1 FROM fact_launch f WHERE f.payload_id = p.id)
UNION ALL
SELECT 'launchpad', id, name FROM dim_launchpad lp
WHERE NOT EXISTS (SELECT 1 FROM fact_launch f WHERE f.launchpad = lp.id)
