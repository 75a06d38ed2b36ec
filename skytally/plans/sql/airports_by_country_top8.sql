SELECT *, total_airports / sum(total_airports) OVER () AS share
FROM (SELECT * FROM {{airports_by_country}} ORDER BY total_airports DESC, country LIMIT 8)
ORDER BY total_airports DESC, country
