SELECT time_bucket, count(icao24) AS nb_avions
FROM (SELECT DISTINCT date_trunc('minute', ingestion_time) AS time_bucket, icao24 FROM positions)
GROUP BY ALL
ORDER BY time_bucket
