WITH seen AS (
    SELECT icao24, min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen,
           (epoch_us((SELECT max(ingestion_time) FROM positions)) - epoch_us(last_seen)) / 1e6 AS silent_seconds
    FROM positions
    WHERE icao24 IS NOT NULL
    GROUP BY icao24
), placed AS (
    SELECT icao24, ingestion_time AS position_time, latitude, longitude
    FROM {{parts/located}}
    QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY ingestion_time DESC, latitude, longitude) = 1
), called AS (
    SELECT icao24, trim(callsign, ' ') AS callsign
    FROM positions
    WHERE trim(callsign, ' ') != ''
    QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY ingestion_time DESC, trim(callsign, ' ')) = 1
)
SELECT * FROM seen LEFT JOIN placed USING (icao24) LEFT JOIN called USING (icao24)
