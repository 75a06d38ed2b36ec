WITH flying AS (
    SELECT icao24, latitude, longitude
    FROM {{parts/newest}}
    WHERE icao24 IS NOT NULL AND NOT on_ground AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY latitude, longitude) = 1
), suitable AS (
    SELECT * FROM {{parts/places}}
    WHERE api_id IN (SELECT airport_api_id FROM runways WHERE isfinite(length_value)
                     AND length_value * CASE length_unit WHEN 0 THEN 1 WHEN 1 THEN 0.3048 END >= 1500)
)
SELECT icao24, row_number() OVER (PARTITION BY icao24 ORDER BY distance_km, api_id) AS choice, api_id, distance_km
FROM flying a, LATERAL (
    SELECT api_id,
           2 * 6371 * asin(sqrt(
               sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
           )) AS distance_km
    FROM suitable b
    ORDER BY distance_km, api_id
    LIMIT 3
)
