-- after launch_records_extended
, carried AS (
    SELECT id, rocket, unnest(list_distinct(payloads)) AS payload
    FROM latest_launch WHERE NOT coalesce(upcoming, false)
),
loads AS (
    SELECT c.id, c.rocket, sum(p.mass_kg) AS kg
    FROM carried c LEFT JOIN dim_payload p ON p.id = c.payload
    GROUP BY c.id, c.rocket HAVING count(*) = count(p.mass_kg)
)
SELECT r.id AS RocketId, r.name AS RocketName, r.cost_per_launch AS CostPerLaunch,
       count(*) AS Launches, sum(l.kg) AS TotalPayloadKg,
       r.cost_per_launch * count(*) / nullif(sum(l.kg), 0) AS CostPerKg
FROM loads l JOIN dim_rocket r ON r.id = l.rocket
GROUP BY r.id, r.name, r.cost_per_launch
