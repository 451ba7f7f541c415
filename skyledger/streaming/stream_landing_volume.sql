SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS Day, count(*) AS RowCount,
       count(DISTINCT id) AS Launches,
       CAST(sum(CASE WHEN landed_at > fetched_at + INTERVAL 1 HOUR THEN 1 ELSE 0 END) AS BIGINT) AS LateRows
FROM launch_feed
GROUP BY 1
