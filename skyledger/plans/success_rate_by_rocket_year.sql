-- over the star
SELECT RocketId, RocketName, Year, Launches, Successes,
       CAST((20000 * Successes + Launches) // (2 * Launches) AS DOUBLE) / 100 AS SuccessRatePct
FROM (SELECT r.id AS RocketId, r.name AS RocketName, substr(f.date_utc, 1, 4) AS Year,
             count(*) AS Launches,
             CAST(sum(CASE WHEN f.success = 1 THEN 1 ELSE 0 END) AS BIGINT) AS Successes
      FROM fact_launch f JOIN dim_rocket r ON f.rocket = r.id
      GROUP BY 1, 2, 3)
