WITH candidates AS (
    SELECT *, true AS is_stored FROM aircraft_refs
    UNION ALL
    SELECT * EXCLUDE (file_id, status), false FROM {{aircraft_csv_load}} WHERE status = 'ok'
)
SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY icao24) THEN 'updated'
            ELSE 'inserted' END AS action
FROM (SELECT * REPLACE (lower(trim(icao24, ' ')) AS icao24) FROM candidates)
WHERE icao24 != ''
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY updated_at DESC, registration DESC, model DESC,
                           category DESC, operator_code DESC, seats DESC, is_stored DESC) = 1
