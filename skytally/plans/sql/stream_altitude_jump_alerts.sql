SELECT icao24, ingestion_time AS alert_time, lag(ingestion_time) OVER track AS previous_time,
       max(baro_altitude) AS altitude, lag(max(baro_altitude)) OVER track AS previous_altitude
FROM positions
WHERE icao24 IS NOT NULL AND isfinite(baro_altitude)
GROUP BY icao24, ingestion_time
WINDOW track AS (PARTITION BY icao24 ORDER BY ingestion_time)
QUALIFY abs(altitude - previous_altitude) > greatest(500, 50 * (epoch_us(alert_time) - epoch_us(previous_time)) / 1e6)
