-- over the star
, counted AS (
    SELECT r.id AS rocket_id, r.name AS rocket_name, f.success,
           row_number() OVER (PARTITION BY r.id ORDER BY f.date_utc, f.id) AS pos,
           count(*) OVER (PARTITION BY r.id) AS total
    FROM fact_launch f JOIN dim_rocket r ON f.rocket = r.id
    WHERE f.date_utc IS NOT NULL AND f.success IS NOT NULL
),
failures AS (
    SELECT *, pos - row_number() OVER (PARTITION BY rocket_id ORDER BY pos) AS island
    FROM counted WHERE success = 0
),
runs AS (
    SELECT rocket_id, island, count(*) AS len, max(pos) AS last_pos, max(total) AS total
    FROM failures GROUP BY rocket_id, island
),
per_rocket AS (
    SELECT rocket_id, max(len) AS longest,
           max(CASE WHEN last_pos = total THEN len END) AS current_run
    FROM runs GROUP BY rocket_id
)
SELECT c.rocket_id AS RocketId, c.rocket_name AS RocketName, count(*) AS Launches,
       CAST(sum(CASE WHEN c.success = 0 THEN 1 ELSE 0 END) AS BIGINT) AS Failures,
       CAST(coalesce(max(p.longest), 0) AS BIGINT) AS LongestFailureStreak,
       CAST(coalesce(max(p.current_run), 0) AS BIGINT) AS CurrentFailureStreak
FROM counted c LEFT JOIN per_rocket p ON p.rocket_id = c.rocket_id
GROUP BY c.rocket_id, c.rocket_name
