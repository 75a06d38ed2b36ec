-- Consecutive visits of an address at two airports.
SELECT *
FROM (SELECT icao24, lag(api_id) OVER visits AS from_api_id, api_id AS to_api_id,
             (epoch_us(ingestion_time) - epoch_us(lag(ingestion_time) OVER visits)) / 1e6 AS seconds
      FROM positions JOIN {{positions_nearest_airport}} USING (icao24, ingestion_time, latitude, longitude)
      WHERE on_ground AND distance_km <= 5
      WINDOW visits AS (PARTITION BY icao24 ORDER BY ingestion_time, api_id))
WHERE from_api_id != to_api_id AND seconds >= 300
