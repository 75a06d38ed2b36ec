WITH reports AS (
    SELECT lower(trim(icao24)) AS address, callsign, ingestion_time, latitude, longitude,
           round(true_track * 100)::BIGINT % 36000 AS heading
    FROM {{parts/located}}
    WHERE trim(icao24) != '' AND NOT on_ground AND true_track BETWEEN 0 AND 360
    QUALIFY row_number() OVER (PARTITION BY address, callsign, ingestion_time
                               ORDER BY latitude, longitude, true_track) = 1
), changes AS (
    SELECT * FROM reports
    QUALIFY heading IS DISTINCT FROM lag(heading) OVER (PARTITION BY address, callsign ORDER BY ingestion_time)
), turns AS (
    SELECT *, lead(ingestion_time) OVER aircraft AS end_time,
           (lead(heading) OVER aircraft - heading + 36000) % 36000 AS rightwards,
           CASE WHEN epoch_us(end_time) - epoch_us(ingestion_time) <= 120e6
                THEN rightwards - if(rightwards > 18000, 36000, 0) END AS turn
    FROM changes
    WINDOW aircraft AS (PARTITION BY address, callsign ORDER BY ingestion_time)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY address, callsign ORDER BY ingestion_time)
              - row_number() OVER (PARTITION BY address, callsign, sign(turn) ORDER BY ingestion_time) AS run
    FROM turns
)
SELECT address AS icao24, callsign, min(ingestion_time) AS start_time, max(end_time) AS end_time,
       arg_min(latitude, ingestion_time) AS latitude, arg_min(longitude, ingestion_time) AS longitude,
       if(turn > 0, 'right', 'left') AS direction, abs(sum(turn))::DOUBLE / 100 AS degrees
FROM runs
WHERE turn IS NOT NULL
GROUP BY address, callsign, direction, run
HAVING abs(sum(turn)) >= 36000
