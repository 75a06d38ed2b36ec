SELECT message_id, state_index, icao24, longitude, latitude, registration, model, category
FROM {{parts/states}} LEFT JOIN {{parts/entries}} ON address = lower(trim(icao24, ' '))
