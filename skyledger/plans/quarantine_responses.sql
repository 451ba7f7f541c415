WITH classified AS (
    SELECT response_id, fetch_id, endpoint, http_status, body,
           CASE WHEN http_status <> 200 THEN 'http_status'
                WHEN NOT json_valid(body) THEN 'malformed'
                WHEN json_type(body) <> 'ARRAY' THEN 'not_array' END AS reason
    FROM raw_responses
),
elements AS (
    SELECT response_id, fetch_id, endpoint, CAST(i AS INTEGER) AS record_index,
           json_extract(body, '$[' || i || ']') AS j
    FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i
          FROM classified WHERE reason IS NULL)
)
SELECT response_id, fetch_id, endpoint, CAST(NULL AS INTEGER) AS record_index, reason
FROM classified WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, fetch_id, endpoint, record_index, 'bad_record' AS reason
FROM elements
WHERE NOT (json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.id') = 'VARCHAR', false)
           AND coalesce(length(json_extract_string(j, '$.id')) > 0, false))
