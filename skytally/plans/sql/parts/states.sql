-- Every state of every snapshot message, decoded.
SELECT message_id, state_index, snapshot_time, state,
       state ->> 0 AS icao24, state ->> 1 AS callsign, state ->> 2 AS origin_country,
       numbers[6] AS longitude, numbers[7] AS latitude, numbers[8] AS baro_altitude, flags[9] AS on_ground,
       numbers[10] AS velocity, numbers[11] AS true_track, numbers[12] AS vertical_rate, numbers[14] AS geo_altitude,
       state ->> 14 AS squawk, flags[16] AS spi,
       try_cast(regexp_extract(state ->> 16, '^(-?\d+)(\.0*)?$', 1) AS BIGINT) AS position_source,
       received_at AS ingestion_time
FROM (SELECT *,
             [CASE WHEN regexp_full_match(text, '[-+.\deE ]+') THEN try_cast(text AS DOUBLE) END
              FOR text IN json_extract_string(state, '$[*]')] AS numbers,
             [CASE lower(text) WHEN 'true' THEN true WHEN 'false' THEN false END
              FOR text IN json_extract_string(state, '$[*]')] AS flags
      FROM (SELECT message_id, received_at, snapshot_time,
                   unnest(states) AS state, generate_subscripts(states, 1) - 1 AS state_index
            FROM {{parts/snapshots}}))
