SELECT date_trunc('minute', ingestion_time) AS minute, origin_country, continent, count(*) AS reports,
       count(DISTINCT lower(trim(icao24, ' '))) FILTER (NOT on_ground) AS active_flights,
       avg(velocity) FILTER (NOT on_ground AND isfinite(velocity)) AS avg_velocity,
       count(*) FILTER (isfinite(baro_altitude) AND isfinite(geo_altitude)
                        AND abs(baro_altitude - geo_altitude) > 300) AS altitude_conflicts
FROM {{parts/states}} LEFT JOIN countries ON country_name = origin_country
WHERE trim(icao24, ' ') != '' AND abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
