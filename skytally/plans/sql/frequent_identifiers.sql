SELECT field, value, count(*) AS reports
FROM positions UNPIVOT (value FOR field IN (icao24, callsign, squawk))
GROUP BY field, value
HAVING count(*) > 0.005 * (SELECT count(*) FROM positions)
