SELECT time_bucket AS window_start, time_bucket + INTERVAL 1 MINUTE AS window_end, nb_avions
FROM {{aircraft_per_minute}}
