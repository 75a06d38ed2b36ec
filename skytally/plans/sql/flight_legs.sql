WITH snapshots AS (
    SELECT icao24, ingestion_time,
           count(*) FILTER (silence IS NULL OR silence > 900e6) OVER (PARTITION BY icao24 ORDER BY ingestion_time) AS leg_no
    FROM (SELECT *, epoch_us(ingestion_time)
                    - lag(epoch_us(ingestion_time)) OVER (PARTITION BY icao24 ORDER BY ingestion_time) AS silence
          FROM (SELECT DISTINCT icao24, ingestion_time FROM positions))
), reports AS (
    SELECT * FROM positions JOIN snapshots USING (icao24, ingestion_time)
), legs AS (
    SELECT icao24, leg_no, min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen,
           count(DISTINCT ingestion_time) AS snapshots,
           max(baro_altitude) FILTER (isfinite(baro_altitude)) AS max_altitude
    FROM reports
    GROUP BY ALL
), votes AS (
    SELECT icao24, leg_no, trim(callsign, ' ') AS voted
    FROM reports
    WHERE voted != ''
    GROUP BY icao24, leg_no, voted
    QUALIFY row_number() OVER (PARTITION BY icao24, leg_no ORDER BY count(DISTINCT ingestion_time) DESC, voted) = 1
), flown AS (
    SELECT icao24, leg_no, sum(distance_km) AS km
    FROM legs JOIN {{parts/points}} USING (icao24)
    WHERE from_time >= first_seen AND ingestion_time <= last_seen
    GROUP BY ALL
)
SELECT legs.*, voted AS callsign, coalesce(km, 0) AS distance_km
FROM legs LEFT JOIN votes USING (icao24, leg_no) LEFT JOIN flown USING (icao24, leg_no)
