WITH signals AS (
    SELECT icao24, squawk, ingestion_time, min(baro_altitude) FILTER (isfinite(baro_altitude)) AS altitude,
           epoch_us(ingestion_time)
           - lag(epoch_us(ingestion_time)) OVER (PARTITION BY icao24, squawk ORDER BY ingestion_time) AS silence
    FROM positions
    WHERE icao24 IS NOT NULL AND squawk IN ('7500', '7600', '7700')
    GROUP BY icao24, squawk, ingestion_time
)
SELECT icao24, squawk, min(ingestion_time) AS started, max(ingestion_time) AS ended, count(*) AS snapshots,
       min(altitude) AS min_altitude
FROM (SELECT *, count(*) FILTER (silence > 600e6) OVER (PARTITION BY icao24, squawk ORDER BY ingestion_time) AS episode
      FROM signals)
GROUP BY icao24, squawk, episode
