WITH sightings AS (
    SELECT DISTINCT icao24, ingestion_time, latitude, longitude FROM {{parts/located}} WHERE icao24 IS NOT NULL
), nearest AS (
    SELECT a.*, api_id,
           2 * 6371 * asin(sqrt(
               sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
           )) AS distance_km
    FROM sightings a JOIN {{parts/places}} b ON b.latitude BETWEEN a.latitude - 0.2 AND a.latitude + 0.2
    WHERE distance_km <= 20
    QUALIFY row_number() OVER (PARTITION BY icao24, ingestion_time, a.latitude, a.longitude
                               ORDER BY distance_km, api_id) = 1
)
SELECT * FROM sightings LEFT JOIN nearest USING (icao24, ingestion_time, latitude, longitude)
