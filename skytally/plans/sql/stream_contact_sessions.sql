WITH reports AS (
    SELECT *, epoch_us(ingestion_time)
              - lag(epoch_us(ingestion_time)) OVER (PARTITION BY icao24 ORDER BY ingestion_time) AS silence
    FROM positions
    WHERE icao24 IS NOT NULL
)
SELECT icao24, min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen, count(*) AS reports,
       count(*) FILTER (NOT on_ground) AS airborne_reports,
       epoch_us((SELECT max(ingestion_time) FROM positions)) - epoch_us(last_seen) > 900e6 AS closed
FROM (SELECT *, count(*) FILTER (silence > 900e6) OVER (PARTITION BY icao24 ORDER BY ingestion_time) AS session_no
      FROM reports)
GROUP BY icao24, session_no
