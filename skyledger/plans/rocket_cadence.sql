-- over the star
SELECT r.id AS RocketId, r.name AS RocketName,
       CASE WHEN regexp_matches(f.date_utc, '^[0-9]{4}-(0[1-9]|1[0-2])')
            THEN substr(f.date_utc, 1, 4) || '-Q' || ((CAST(substr(f.date_utc, 6, 2) AS INT) + 2) // 3) END AS Quarter,
       count(*) AS Launches, r.cost_per_launch AS CostPerLaunch, r.stages AS Stages
FROM fact_launch f JOIN dim_rocket r ON f.rocket = r.id
GROUP BY ALL
