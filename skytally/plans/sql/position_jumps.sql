SELECT icao24, ingestion_time AS to_time, from_time, distance_km, 1000 * distance_km / seconds AS speed
FROM {{parts/points}}
WHERE distance_km > 20 AND speed > 700
