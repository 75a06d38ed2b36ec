-- One name per airline code.
SELECT airline_code, airline_name
FROM airlines
QUALIFY row_number() OVER (PARTITION BY airline_code ORDER BY active IS NOT TRUE, airline_name) = 1
