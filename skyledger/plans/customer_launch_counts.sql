-- over the star
SELECT Customer, Launches, Successes,
       CAST((20000 * Successes + Launches) // (2 * Launches) AS DOUBLE) / 100 AS SuccessRatePct,
       TotalPayloadKg
FROM (SELECT p.customer AS Customer, count(*) AS Launches,
             CAST(sum(CASE WHEN f.success = 1 THEN 1 ELSE 0 END) AS BIGINT) AS Successes,
             sum(p.mass_kg) AS TotalPayloadKg
      FROM fact_launch f JOIN dim_payload p ON f.payload_id = p.id
      WHERE p.customer IS NOT NULL
      GROUP BY p.customer)
