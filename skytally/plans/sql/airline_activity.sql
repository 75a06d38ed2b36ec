SELECT airline_code, airline_name, count(*) AS reports, count(DISTINCT flight) AS callsigns,
       count(DISTINCT icao24) AS aircraft, rank() OVER (ORDER BY count(DISTINCT icao24) DESC) AS fleet_rank
FROM (SELECT icao24, upper(trim(callsign, ' ')) AS flight, flight[:3] AS airline_code FROM positions)
LEFT JOIN {{parts/airline_names}} USING (airline_code)
WHERE regexp_matches(flight, '^[A-Z]{3}[0-9]')
GROUP BY airline_code, airline_name
