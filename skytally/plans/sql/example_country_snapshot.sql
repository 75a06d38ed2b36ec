SELECT * FROM {{parts/newest}} WHERE origin_country = 'Veldoria' ORDER BY icao24
