WITH lines AS (
    SELECT file_id, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line FROM aircraft_files
), records AS (
    SELECT file_id,
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                          lambda text: nullif(if(text LIKE '"%"', replace(text[2:-2], '""', '"'), text), '')) AS f
    FROM lines
    WHERE line != ''
), judged AS (
    SELECT *, try_cast(regexp_extract(f[6], '^[+-]?\d+$') AS BIGINT) AS seats,
           try_cast(regexp_extract(f[7], '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$') AS TIMESTAMPTZ) AS updated_at,
           CASE WHEN len(f) != 7 THEN 'field_count'
                WHEN coalesce(trim(f[1], ' '), '') = '' THEN 'no_address'
                WHEN f[6] IS NOT NULL AND seats IS NULL OR f[7] IS NOT NULL AND updated_at IS NULL THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM records
)
SELECT file_id, status, f[1] AS icao24, f[2] AS registration, f[3] AS model, f[4] AS category,
       f[5] AS operator_code, seats, updated_at
FROM judged
WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_id, status FROM judged WHERE status != 'ok'
