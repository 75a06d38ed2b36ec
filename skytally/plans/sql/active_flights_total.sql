SELECT max(ingestion_time) AS snapshot_time, count(DISTINCT icao24) FILTER (NOT on_ground) AS active_flights
FROM {{parts/newest}}
