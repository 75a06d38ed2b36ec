SELECT DISTINCT icao24,
       to_timestamp(try_cast(regexp_extract(state ->> 3, '^(-?\d{1,11})(\.0*)?$', 1) AS BIGINT)) AS report_time,
       longitude, latitude, baro_altitude
FROM {{parts/states}}
WHERE icao24 IS NOT NULL AND report_time IS NOT NULL
