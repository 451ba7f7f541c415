-- over the star
, launch_extra AS (
    SELECT id, name, date_utc, rocket, launchpad, upcoming, date_precision, payloads,
           fetch_id, fetched_at
    FROM launch_feed
    UNION ALL
    SELECT r.id,
        CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END,
        CASE WHEN json_type(j, '$.date_utc') = 'VARCHAR' THEN json_extract_string(j, '$.date_utc') END,
        CASE WHEN json_type(j, '$.rocket') = 'VARCHAR' THEN json_extract_string(j, '$.rocket') END,
        CASE WHEN json_type(j, '$.launchpad') = 'VARCHAR' THEN json_extract_string(j, '$.launchpad') END,
        CASE WHEN json_type(j, '$.upcoming') = 'BOOLEAN' THEN CAST(json_extract(j, '$.upcoming') AS BOOLEAN) END,
        CASE WHEN json_type(j, '$.date_precision') = 'VARCHAR' THEN json_extract_string(j, '$.date_precision') END,
        CASE WHEN json_type(j, '$.payloads') = 'ARRAY'
             THEN [json_extract_string(x, '$') FOR x IN json_extract(j, '$.payloads[*]')
                   IF json_type(x) = 'VARCHAR'] END,
        r.fetch_id, r.fetched_at
    FROM raw_records r WHERE endpoint = 'launches'
),
latest_launch AS (
    SELECT * FROM launch_extra
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
