SELECT 'selection' AS panel, count(*) AS row_count FROM {{parts/selection}}
UNION ALL SELECT 'latest', count(*) FROM {{example_country_snapshot}}
UNION ALL SELECT 'aircraft', count(*) FROM (SELECT DISTINCT icao24 FROM {{example_country_snapshot}})
UNION ALL SELECT 'airports', count(*) FROM airports
UNION ALL SELECT 'top_countries', count(*) FROM {{aircraft_by_country_top20}}
UNION ALL SELECT 'countries', count(*) FROM {{country_list}}
UNION ALL SELECT 'callsigns', count(*) FROM {{callsign_list}}
