SELECT ['country', 'continent', NULL, 'total'][grouping(continent, origin_country) + 1] AS level,
       continent, origin_country, count(*) AS reports, count(DISTINCT icao24) AS aircraft,
       100 * avg((on_ground IS TRUE)::INTEGER) AS on_ground_pct,
       avg(velocity) FILTER (isfinite(velocity)) AS avg_velocity
FROM positions LEFT JOIN countries ON country_name = origin_country
GROUP BY ROLLUP (continent, origin_country)
HAVING count(*) > 0
