SELECT icao24, date_trunc('hour', ingestion_time) AS hour, count(*) AS n_points,
       min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen,
       list(longitude ORDER BY ingestion_time) AS longitudes, list(latitude ORDER BY ingestion_time) AS latitudes
FROM {{parts/points}}
GROUP BY ALL
