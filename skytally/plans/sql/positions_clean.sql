SELECT DISTINCT * REPLACE (lower(trim(icao24, ' ')) AS icao24, nullif(trim(callsign, ' '), '') AS callsign)
FROM {{parts/located}}
WHERE trim(icao24, ' ') != ''
