-- over the star
SELECT lp.id AS LaunchpadId, lp.name AS Launchpad, lp.region AS Region,
       substr(f.date_utc, 1, 7) AS YearMonth, count(*) AS Launches,
       CAST(sum(CASE WHEN f.success = 1 THEN 1 ELSE 0 END) AS BIGINT) AS Successes
FROM fact_launch f JOIN dim_launchpad lp ON f.launchpad = lp.id
GROUP BY 1, 2, 3, 4
