SELECT * FROM {{parts/newest}} ORDER BY icao24
