-- over the star
SELECT 'DimRocket' AS table_name, count(DISTINCT id) AS row_count FROM dim_rocket
UNION ALL SELECT 'DimPayload', count(DISTINCT id) FROM dim_payload
UNION ALL SELECT 'DimLaunchpad', count(DISTINCT id) FROM dim_launchpad
UNION ALL SELECT 'FactLaunch', count(DISTINCT id) FROM fact_launch
