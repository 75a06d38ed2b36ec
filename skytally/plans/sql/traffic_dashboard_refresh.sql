SELECT 'aircraft_per_minute' AS panel, strftime(time_bucket AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS label,
       nb_avions::DOUBLE AS value
FROM {{aircraft_per_minute}}
UNION ALL SELECT 'airports_by_country', country, total_airports FROM {{airports_by_country}}
UNION ALL SELECT 'airports_by_privacy', private::VARCHAR, total_airports FROM {{airports_by_privacy}}
UNION ALL SELECT 'on_ground_ratio', NULL, avg_onground_ratio FROM {{on_ground_ratio}}
UNION ALL SELECT 'heatmap', NULL, least(count(*), 50) FROM positions
