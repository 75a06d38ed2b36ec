WITH cutoff AS (SELECT date_trunc('hour', max(ingestion_time)) - INTERVAL 1 HOUR FROM positions)
SELECT * FROM positions WHERE ingestion_time >= (SELECT * FROM cutoff)
UNION ALL
SELECT DISTINCT * FROM positions WHERE ingestion_time < (SELECT * FROM cutoff) AND icao24 IS NOT NULL
QUALIFY ingestion_time = max(ingestion_time) OVER (PARTITION BY icao24, floor(epoch(ingestion_time) / 300))
