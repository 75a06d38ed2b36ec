SELECT * FROM positions WHERE callsign = 'VQA101  ' ORDER BY icao24
