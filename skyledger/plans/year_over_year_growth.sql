-- over the star
, yearly AS (
    SELECT substr(date_utc, 1, 4) AS Year, count(*) AS Launches
    FROM fact_launch WHERE regexp_full_match(substr(date_utc, 1, 4), '[0-9]{4}')
    GROUP BY 1
)
SELECT y.Year, y.Launches, p.Launches AS PrevLaunches,
       sign(y.Launches - p.Launches)
         * CAST((20000 * abs(y.Launches - p.Launches) + p.Launches) // (2 * p.Launches) AS DOUBLE)
         / 100 AS GrowthPct
FROM yearly y LEFT JOIN yearly p ON CAST(p.Year AS INTEGER) = CAST(y.Year AS INTEGER) - 1
