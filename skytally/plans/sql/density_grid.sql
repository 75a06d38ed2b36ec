SELECT floor(latitude)::BIGINT AS zone_lat, floor(longitude)::BIGINT AS zone_lon,
       count(*) AS reports, count(DISTINCT icao24) AS aircraft
FROM {{parts/located}}
GROUP BY ALL
