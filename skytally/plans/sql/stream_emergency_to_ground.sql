SELECT signal.icao24, signal.ingestion_time AS signal_time, signal.squawk, min(ground.ingestion_time) AS ground_time
FROM (SELECT * FROM positions WHERE icao24 IS NOT NULL AND NOT on_ground AND squawk IN ('7500', '7600', '7700')) signal
LEFT JOIN (SELECT * FROM positions WHERE on_ground) ground
       ON ground.icao24 = signal.icao24 AND ground.ingestion_time > signal.ingestion_time
      AND ground.ingestion_time <= signal.ingestion_time + INTERVAL 1 HOUR
GROUP BY ALL
