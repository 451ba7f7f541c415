-- after launch_records_extended
, payload_claims AS (
    SELECT id, launch, fetch_id, fetched_at FROM payload_feed
    UNION ALL
    SELECT id, CASE WHEN json_type(j, '$.launch') = 'VARCHAR' THEN json_extract_string(j, '$.launch') END,
           fetch_id, fetched_at
    FROM raw_records WHERE endpoint = 'payloads'
),
latest_claim AS (
    SELECT * FROM payload_claims
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT c.id AS PayloadId, c.launch AS LaunchId,
       CASE WHEN l.id IS NULL THEN 'unknown_launch' ELSE 'not_listed' END AS Issue
FROM latest_claim c LEFT JOIN latest_launch l ON c.launch = l.id
WHERE c.launch IS NOT NULL
  AND (l.id IS NULL OR NOT coalesce(list_contains(l.payloads, c.id), false))
