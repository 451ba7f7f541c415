-- over the star
SELECT Orbit, Launches, MassKnown,
       CASE WHEN MassKnown > 0 THEN CAST((50 * q + MassKnown) // (2 * MassKnown) AS DOUBLE) / 100 END
           AS AvgPayloadKg,
       MaxPayloadKg
FROM (SELECT p.orbit AS Orbit, count(*) AS Launches, count(p.mass_kg) AS MassKnown,
             CAST(round(4 * sum(p.mass_kg)) AS BIGINT) AS q, max(p.mass_kg) AS MaxPayloadKg
      FROM fact_launch f JOIN dim_payload p ON f.payload_id = p.id
      GROUP BY p.orbit)
