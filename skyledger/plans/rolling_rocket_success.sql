-- over the star
, windowed AS (
    SELECT f.id, r.id AS rocket_id, f.date_utc,
           count(*) OVER w AS n,
           sum(CASE WHEN f.success = 1 THEN 1 ELSE 0 END) OVER w AS s
    FROM fact_launch f JOIN dim_rocket r ON f.rocket = r.id
    WHERE f.date_utc IS NOT NULL
    WINDOW w AS (PARTITION BY r.id ORDER BY f.date_utc, f.id
                 ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT id AS LaunchID, rocket_id AS RocketId, date_utc AS DateUtc, n AS WindowLaunches,
       CAST(s AS BIGINT) AS WindowSuccesses,
       CAST((20000 * s + n) // (2 * n) AS DOUBLE) / 100 AS WindowRatePct
FROM windowed
