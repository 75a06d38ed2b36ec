SELECT * FROM positions ORDER BY icao24
