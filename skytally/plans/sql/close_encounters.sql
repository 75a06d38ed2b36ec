WITH flying AS (
    SELECT lower(trim(icao24, ' ')) AS address, ingestion_time, latitude, longitude, baro_altitude
    FROM {{parts/located}}
    WHERE address != '' AND NOT on_ground AND isfinite(baro_altitude)
), pairs AS (
    SELECT a.address AS icao24_a, b.address AS icao24_b, ingestion_time,
           2 * 6371 * asin(sqrt(
               sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
           )) AS distance_km
    FROM flying a JOIN flying b USING (ingestion_time)
    WHERE a.address < b.address AND abs(a.baro_altitude - b.baro_altitude) < 300
)
SELECT icao24_a, icao24_b, count(DISTINCT ingestion_time) AS snapshots, min(ingestion_time) AS first_time,
       max(ingestion_time) AS last_time, min(distance_km) AS min_distance_km
FROM pairs
WHERE distance_km < 9.26
GROUP BY ALL
