SELECT floor(latitude / 5)::BIGINT * 5 AS zone_lat, floor(longitude / 5)::BIGINT * 5 AS zone_lon,
       avg(velocity) AS avg_velocity, count(*) AS reports
FROM {{parts/located}}
WHERE isfinite(velocity)
GROUP BY ALL
