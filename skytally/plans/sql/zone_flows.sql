SELECT floor(from_latitude)::BIGINT AS from_lat, floor(from_longitude)::BIGINT AS from_lon,
       floor(latitude)::BIGINT AS to_lat, floor(longitude)::BIGINT AS to_lon,
       count(*) AS crossings, count(DISTINCT icao24) AS aircraft
FROM {{parts/points}}
WHERE seconds <= 900 AND (from_lat != to_lat OR from_lon != to_lon)
GROUP BY ALL
