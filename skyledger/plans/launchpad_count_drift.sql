-- over the star
, counts AS (
    SELECT launchpad, count(*) AS n, sum(CASE WHEN success = 1 THEN 1 ELSE 0 END) AS s
    FROM fact_launch WHERE launchpad IS NOT NULL GROUP BY launchpad
)
SELECT lp.id AS LaunchpadId, lp.name AS Launchpad, lp.launch_attempts AS StoredAttempts,
       CAST(coalesce(c.n, 0) AS BIGINT) AS Launches,
       CAST(coalesce(c.n, 0) - lp.launch_attempts AS BIGINT) AS AttemptsGap,
       lp.launch_successes AS StoredSuccesses, CAST(coalesce(c.s, 0) AS BIGINT) AS Successes,
       CAST(coalesce(c.s, 0) - lp.launch_successes AS BIGINT) AS SuccessesGap
FROM dim_launchpad lp LEFT JOIN counts c ON c.launchpad = lp.id
