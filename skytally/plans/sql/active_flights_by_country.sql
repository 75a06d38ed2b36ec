SELECT origin_country, count(DISTINCT icao24) AS active_flights
FROM {{parts/newest}}
WHERE NOT on_ground AND icao24 IS NOT NULL
GROUP BY ALL
