SELECT origin_country AS pays_origine, count(icao24) AS nombre_avions
FROM (SELECT DISTINCT origin_country, icao24 FROM positions WHERE origin_country IS NOT NULL)
GROUP BY ALL
ORDER BY nombre_avions DESC, pays_origine
LIMIT 20
