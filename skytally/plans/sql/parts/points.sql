-- One place per address and snapshot, with the step from the address's previous one.
SELECT *, (epoch_us(ingestion_time) - epoch_us(from_time)) / 1e6 AS seconds,
       2 * 6371 * asin(sqrt(
           sin(radians(latitude - from_latitude) / 2) ** 2
           + cos(radians(from_latitude)) * cos(radians(latitude)) * sin(radians(longitude - from_longitude) / 2) ** 2
       )) AS distance_km
FROM (SELECT *, lag(ingestion_time) OVER track AS from_time, lag(latitude) OVER track AS from_latitude,
             lag(longitude) OVER track AS from_longitude
      FROM (SELECT icao24, ingestion_time, latitude, longitude
            FROM {{parts/located}}
            WHERE icao24 IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY icao24, ingestion_time ORDER BY latitude, longitude) = 1)
      WINDOW track AS (PARTITION BY icao24 ORDER BY ingestion_time))
