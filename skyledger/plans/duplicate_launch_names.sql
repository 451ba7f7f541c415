-- over the star
SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS NameKey,
       count(DISTINCT id) AS Launches, count(DISTINCT name) AS Variants
FROM fact_launch WHERE name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT id) >= 2
