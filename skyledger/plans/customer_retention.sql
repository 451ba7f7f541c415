-- after launch_records_extended
, days AS (
    SELECT DISTINCT p.customer, try_strptime(substr(f.date_utc, 1, 10), '%Y-%m-%d')::DATE AS d
    FROM fact_launch f JOIN latest_launch l ON l.id = f.id JOIN dim_payload p ON f.payload_id = p.id
    WHERE p.customer IS NOT NULL AND NOT coalesce(l.upcoming, false)
      AND regexp_full_match(substr(f.date_utc, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
ordered AS (
    SELECT customer, d, row_number() OVER (PARTITION BY customer ORDER BY d) AS n,
           lead(d) OVER (PARTITION BY customer ORDER BY d) AS next_d
    FROM days WHERE d IS NOT NULL
),
cohorts AS (
    SELECT CAST(year(d) AS VARCHAR) AS Cohort, count(*) AS Customers,
           CAST(sum(CASE WHEN next_d - d <= 365 THEN 1 ELSE 0 END) AS BIGINT) AS "Returning"
    FROM ordered WHERE n = 1 AND d + 365 <= (SELECT max(d) FROM days) GROUP BY 1
)
SELECT Cohort, Customers, "Returning",
       CAST((20000 * "Returning" + Customers) // (2 * Customers) AS DOUBLE) / 100 AS RetentionPct
FROM cohorts
