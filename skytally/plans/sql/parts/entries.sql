-- The newest entry of each listed address.
SELECT lower(trim(icao24, ' ')) AS address, * EXCLUDE (icao24)
FROM aircraft_refs
WHERE address != ''
QUALIFY row_number() OVER (PARTITION BY address ORDER BY updated_at DESC, registration DESC, model DESC,
                                                         category DESC, operator_code DESC, seats DESC) = 1
