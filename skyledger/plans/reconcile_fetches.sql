-- over the star
, landed AS (
    SELECT fetch_id, id, 'parquet' AS landing_format FROM launch_feed
    UNION ALL SELECT fetch_id, id, 'parquet' FROM payload_feed
    UNION ALL SELECT fetch_id, id, 'parquet' FROM rocket_feed
    UNION ALL SELECT fetch_id, id, 'parquet' FROM launchpad_feed
    UNION ALL SELECT fetch_id, id, 'json' FROM raw_records
),
counted AS (
    SELECT fetch_id, landing_format, count(DISTINCT id) AS n FROM landed GROUP BY ALL
)
SELECT l.fetch_id, l.endpoint, l.landing_format, l.records_declared,
       CAST(coalesce(c.n, 0) AS BIGINT) AS records_landed,
       CAST(coalesce(c.n, 0) - l.records_declared AS BIGINT) AS difference
FROM fetch_log l LEFT JOIN counted c
  ON l.fetch_id = c.fetch_id AND l.landing_format = c.landing_format
