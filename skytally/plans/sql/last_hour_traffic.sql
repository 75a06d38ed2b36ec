WITH minutes AS (
    SELECT (SELECT date_trunc('minute', max(ingestion_time)) FROM positions) - to_minutes(back) AS time_bucket
    FROM range(60) steps(back)
), reports AS (
    SELECT icao24, on_ground, date_trunc('minute', ingestion_time) AS minute,
           CASE WHEN NOT on_ground AND isfinite(velocity) THEN velocity END AS speed
    FROM positions
)
SELECT time_bucket, count(DISTINCT icao24) FILTER (minute = time_bucket) AS aircraft,
       count(DISTINCT icao24) FILTER (minute = time_bucket AND NOT on_ground) AS active_flights,
       avg(speed) FILTER (minute = time_bucket) AS avg_velocity, avg(speed) AS avg_velocity_5min
FROM minutes LEFT JOIN reports ON minute BETWEEN time_bucket - INTERVAL 4 MINUTE AND time_bucket
WHERE time_bucket IS NOT NULL
GROUP BY time_bucket
