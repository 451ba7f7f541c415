-- over the star
, deliveries AS (SELECT DISTINCT * FROM launch_deliveries),
compared AS (
    SELECT id, fetch_id, fetched_at,
           row_number() OVER w AS seq,
           list_filter([
             CASE WHEN name IS DISTINCT FROM lag(name) OVER w THEN 'name' END,
             CASE WHEN date_utc IS DISTINCT FROM lag(date_utc) OVER w THEN 'date_utc' END,
             CASE WHEN success IS DISTINCT FROM lag(success) OVER w THEN 'success' END,
             CASE WHEN rocket IS DISTINCT FROM lag(rocket) OVER w THEN 'rocket' END,
             CASE WHEN payload_id IS DISTINCT FROM lag(payload_id) OVER w THEN 'payload_id' END,
             CASE WHEN launchpad IS DISTINCT FROM lag(launchpad) OVER w THEN 'launchpad' END,
             CASE WHEN details IS DISTINCT FROM lag(details) OVER w THEN 'details' END,
             CASE WHEN flight_number IS DISTINCT FROM lag(flight_number) OVER w THEN 'flight_number' END
           ], lambda x: x IS NOT NULL) AS changed_columns
    FROM deliveries
    WINDOW w AS (PARTITION BY id ORDER BY fetched_at, fetch_id)
)
SELECT id, fetch_id, fetched_at, changed_columns
FROM compared WHERE seq > 1 AND len(changed_columns) > 0
