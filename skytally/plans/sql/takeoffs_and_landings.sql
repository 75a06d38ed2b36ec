SELECT icao24, ingestion_time AS event_time, lag(ingestion_time) OVER track AS previous_time,
       if(bool_or(on_ground), 'landing', 'takeoff') AS event
FROM positions
WHERE icao24 IS NOT NULL AND on_ground IS NOT NULL
GROUP BY icao24, ingestion_time
WINDOW track AS (PARTITION BY icao24 ORDER BY ingestion_time)
QUALIFY bool_or(on_ground) != lag(bool_or(on_ground)) OVER track
        AND epoch_us(event_time) - epoch_us(previous_time) <= 900e6
