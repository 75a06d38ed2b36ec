WITH states AS (
    SELECT icao24, ingestion_time, on_ground, latitude, longitude, true_track,
           dense_rank() OVER (PARTITION BY icao24 ORDER BY ingestion_time) AS number
    FROM {{parts/located}}
    WHERE icao24 IS NOT NULL AND on_ground IS NOT NULL AND isfinite(true_track)
    QUALIFY row_number() OVER (PARTITION BY icao24, ingestion_time
                               ORDER BY on_ground DESC, latitude DESC, longitude DESC, true_track DESC) = 1
), movements AS (
    SELECT ground.* EXCLUDE (true_track), air.true_track, air.number > ground.number AS is_takeoff
    FROM states AS ground JOIN states AS air USING (icao24)
    WHERE abs(air.number - ground.number) = 1 AND ground.on_ground AND NOT air.on_ground
      AND abs(epoch_us(air.ingestion_time) - epoch_us(ground.ingestion_time)) <= 120e6
), used AS (
    SELECT api_id, is_takeoff, (
               SELECT designator
               FROM (SELECT designator, abs(true_heading - true_track) % 360 AS apart
                     FROM runways
                     WHERE airport_api_id = api_id AND designator IS NOT NULL AND isfinite(true_heading))
               WHERE least(apart, 360 - apart) <= 30
               ORDER BY least(apart, 360 - apart), designator
               LIMIT 1
           ) AS designator
    FROM movements JOIN {{positions_nearest_airport}} USING (icao24, ingestion_time, latitude, longitude)
    WHERE distance_km <= 5
)
SELECT api_id, designator, count(*) FILTER (is_takeoff) AS takeoffs, count(*) FILTER (NOT is_takeoff) AS landings
FROM used
GROUP BY ALL
