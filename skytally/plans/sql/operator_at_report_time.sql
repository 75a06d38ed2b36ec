SELECT seen.icao24, ingestion_time, registration, operator_code, updated_at AS entry_time
FROM (SELECT DISTINCT lower(trim(icao24, ' ')) AS icao24, ingestion_time FROM positions) seen
LEFT JOIN aircraft_refs listed ON lower(trim(listed.icao24, ' ')) = seen.icao24 AND updated_at <= ingestion_time
WHERE seen.icao24 != ''
QUALIFY row_number() OVER (PARTITION BY seen.icao24, ingestion_time
                           ORDER BY updated_at DESC, registration DESC, operator_code DESC) = 1
