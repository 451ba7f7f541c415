-- over the star
SELECT lp.region AS Region, p.orbit AS Orbit, count(*) AS Launches,
       CAST(sum(CASE WHEN f.success = 1 THEN 1 ELSE 0 END) AS BIGINT) AS Successes
FROM fact_launch f
LEFT JOIN dim_launchpad lp ON f.launchpad = lp.id
LEFT JOIN dim_payload p ON f.payload_id = p.id
GROUP BY 1, 2
