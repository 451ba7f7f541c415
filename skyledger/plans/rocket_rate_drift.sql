-- over the star
, counts AS (
    SELECT rocket, count(*) AS n, sum(CASE WHEN success = 1 THEN 1 ELSE 0 END) AS s
    FROM fact_launch WHERE rocket IS NOT NULL GROUP BY rocket
),
rated AS (
    SELECT r.id, r.name, r.success_rate_pct, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
           CASE WHEN c.n > 0 THEN (20000 * c.s + c.n) // (2 * c.n) END AS q
    FROM dim_rocket r LEFT JOIN counts c ON c.rocket = r.id
)
SELECT id AS RocketId, name AS RocketName, success_rate_pct AS StoredRatePct, n AS Launches,
       CAST(q AS DOUBLE) / 100 AS ComputedRatePct,
       CAST(q - 100 * success_rate_pct AS DOUBLE) / 100 AS Drift
FROM rated
