SELECT DISTINCT callsign FROM positions WHERE callsign IS NOT NULL ORDER BY ALL
