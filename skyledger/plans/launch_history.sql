-- over the star
, deliveries AS (SELECT DISTINCT * FROM launch_deliveries),
marked AS (
    SELECT *,
           row_number() OVER w = 1
           OR name IS DISTINCT FROM lag(name) OVER w
           OR date_utc IS DISTINCT FROM lag(date_utc) OVER w
           OR success IS DISTINCT FROM lag(success) OVER w
           OR rocket IS DISTINCT FROM lag(rocket) OVER w
           OR payload_id IS DISTINCT FROM lag(payload_id) OVER w
           OR launchpad IS DISTINCT FROM lag(launchpad) OVER w
           OR details IS DISTINCT FROM lag(details) OVER w
           OR flight_number IS DISTINCT FROM lag(flight_number) OVER w AS starts
    FROM deliveries
    WINDOW w AS (PARTITION BY id ORDER BY fetched_at, fetch_id)
),
versions AS (SELECT * FROM marked WHERE starts)
SELECT id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at, fetch_id) AS valid_to,
       name, date_utc, success, rocket, payload_id, launchpad, details, flight_number
FROM versions
