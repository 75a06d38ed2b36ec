WITH ticks AS (
    SELECT *, unnest(generate_series(date_trunc('minute', from_time), ingestion_time, INTERVAL 1 MINUTE)) AS minute
    FROM {{parts/points}}
    WHERE seconds <= 300
), placed AS (
    SELECT *, (epoch_us(minute) - epoch_us(from_time)) / 1e6 / seconds AS progress, longitude - from_longitude AS east,
           from_longitude + progress * if(abs(east) > 180, east - 360 * sign(east)::INTEGER, east) AS unwrapped
    FROM ticks
    WHERE minute >= from_time AND minute < ingestion_time
)
SELECT icao24, minute, from_latitude + progress * (latitude - from_latitude) AS latitude,
       unwrapped - 360 * floor((unwrapped + 180) / 360) AS longitude
FROM placed
