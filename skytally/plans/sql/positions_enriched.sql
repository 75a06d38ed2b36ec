SELECT positions.*, registration, model, category, operator_code, airline_name, continent
FROM positions
LEFT JOIN {{parts/entries}} ON address = lower(trim(icao24, ' '))
LEFT JOIN {{parts/airline_names}} ON airline_code = operator_code
LEFT JOIN countries ON country_name = origin_country
