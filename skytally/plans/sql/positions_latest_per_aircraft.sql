SELECT icao24, callsign, origin_country, longitude, latitude, baro_altitude, velocity, ingestion_time
FROM {{parts/newest}}
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY callsign DESC, origin_country DESC, longitude DESC,
                           latitude DESC, baro_altitude DESC, velocity DESC) = 1
ORDER BY icao24
