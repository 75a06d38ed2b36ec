-- This holds as long as no row arrives more than ten minutes late.
SELECT * FROM {{stream_aircraft_per_minute}}
WHERE window_end <= (SELECT max(ingestion_time) - INTERVAL 10 MINUTE FROM positions)
