SELECT icao24, callsign, origin_country, longitude, latitude, baro_altitude, velocity, ingestion_time
FROM positions
WHERE icao24 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY ingestion_time DESC, callsign DESC, origin_country DESC,
                           longitude DESC, latitude DESC, baro_altitude DESC, velocity DESC) = 1
