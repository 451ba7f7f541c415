-- over the star
, days AS (
    SELECT DISTINCT lp.id, lp.name, try_strptime(substr(f.date_utc, 1, 10), '%Y-%m-%d')::DATE AS d
    FROM fact_launch f JOIN dim_launchpad lp ON f.launchpad = lp.id
    WHERE regexp_full_match(substr(f.date_utc, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
gaps AS (
    SELECT id, name, d, d - lag(d) OVER (PARTITION BY id ORDER BY d) AS gap
    FROM days WHERE d IS NOT NULL
)
SELECT id AS LaunchpadId, name AS Launchpad, count(*) AS LaunchDays,
       CAST(min(gap) AS BIGINT) AS MinGapDays, CAST(max(gap) AS BIGINT) AS MaxGapDays,
       CAST((200 * sum(gap) + count(gap)) // (2 * count(gap)) AS DOUBLE) / 100 AS AvgGapDays
FROM gaps GROUP BY id, name HAVING count(*) >= 2
