WITH classified AS (
    SELECT fetch_id, endpoint, page,
           http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS good
    FROM raw_responses
),
counted AS (
    SELECT fetch_id, endpoint, page, count(*) AS Attempts,
           CAST(sum(CASE WHEN good THEN 0 ELSE 1 END) AS BIGINT) AS Failed,
           CAST(sum(CASE WHEN good THEN 1 ELSE 0 END) AS BIGINT) AS Good
    FROM classified GROUP BY ALL
)
SELECT fetch_id, endpoint, page, Attempts, Failed, Good, Failed > 0 AND Good > 0 AS Recovered
FROM counted WHERE Failed > 0 OR Good > 1
