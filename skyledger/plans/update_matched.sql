-- after merge_split
SELECT t.id,
       CASE WHEN b.id IS NULL THEN t.name ELSE b.name END AS name,
       CASE WHEN b.id IS NULL THEN t.date_utc ELSE b.date_utc END AS date_utc,
       CASE WHEN b.id IS NULL THEN t.success ELSE b.success END AS success,
       CASE WHEN b.id IS NULL THEN t.rocket ELSE b.rocket END AS rocket,
       CASE WHEN b.id IS NULL THEN t.payload_id ELSE b.payload_id END AS payload_id,
       CASE WHEN b.id IS NULL THEN t.launchpad ELSE b.launchpad END AS launchpad,
       CASE WHEN b.id IS NULL THEN t.details ELSE b.details END AS details,
       CASE WHEN b.id IS NULL THEN t.flight_number ELSE b.flight_number END AS flight_number
FROM target t LEFT JOIN batch b ON t.id = b.id
