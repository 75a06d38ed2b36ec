SELECT icao24 AS message_key, * FROM positions
