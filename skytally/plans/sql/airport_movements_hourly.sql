WITH states AS (
    SELECT icao24, ingestion_time, on_ground, latitude, longitude, epoch_us(ingestion_time) AS micros
    FROM {{parts/located}}
    WHERE icao24 IS NOT NULL AND on_ground IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY icao24, ingestion_time
                               ORDER BY on_ground DESC, latitude DESC, longitude DESC) = 1
), movements AS (
    SELECT *, NOT lead(on_ground) OVER track AND lead(micros) OVER track - micros <= 900e6 AS departs,
           NOT lag(on_ground) OVER track AND micros - lag(micros) OVER track <= 900e6 AS arrives
    FROM states
    WINDOW track AS (PARTITION BY icao24 ORDER BY ingestion_time)
)
SELECT api_id, date_trunc('hour', ingestion_time) AS hour,
       count(*) FILTER (departs) AS departures, count(*) FILTER (arrives) AS arrivals
FROM movements JOIN {{positions_nearest_airport}} USING (icao24, ingestion_time, latitude, longitude)
WHERE on_ground AND (departs OR arrives) AND distance_km <= 5
GROUP BY ALL
