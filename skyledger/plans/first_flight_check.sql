-- over the star
, firsts AS (
    SELECT rocket, min(substr(date_utc, 1, 10)) AS d
    FROM fact_launch WHERE date_utc IS NOT NULL AND rocket IS NOT NULL GROUP BY rocket
)
SELECT r.id AS RocketId, r.name AS RocketName, r.first_flight AS StoredFirstFlight,
       f.d AS FirstLaunchDate,
       CASE WHEN f.d IS NULL THEN 'no_launches'
            WHEN r.first_flight IS NULL THEN 'missing'
            WHEN r.first_flight > f.d THEN 'after_first_launch'
            ELSE 'ok' END AS Status
FROM dim_rocket r LEFT JOIN firsts f ON f.rocket = r.id
