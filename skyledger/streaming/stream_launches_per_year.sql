WITH latest AS (
    SELECT * FROM launch_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT Year, TotalLaunches, Successes,
       CAST((20000 * Successes + TotalLaunches) // (2 * TotalLaunches) AS DOUBLE) / 100 AS SuccessRatePct
FROM (SELECT substr(date_utc, 1, 4) AS Year, count(*) AS TotalLaunches,
             CAST(sum(CASE WHEN success THEN 1 ELSE 0 END) AS BIGINT) AS Successes
      FROM latest GROUP BY 1)
