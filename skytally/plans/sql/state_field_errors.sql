WITH fields(field, place) AS (
    VALUES ('longitude', 5), ('latitude', 6), ('baro_altitude', 7), ('on_ground', 8), ('velocity', 9),
           ('true_track', 10), ('vertical_rate', 11), ('geo_altitude', 13), ('spi', 15), ('position_source', 16)
), outcomes AS (
    SELECT field, json_array_length(state) <= place AS is_absent, state ->> place AS text,
           CASE WHEN field IN ('on_ground', 'spi') THEN try_cast(text AS BOOLEAN) IS NOT NULL
                WHEN field = 'position_source' THEN regexp_full_match(text, '-?\d+(\.0*)?')
                ELSE try_cast(text AS DOUBLE) IS NOT NULL END AS converts
    FROM fields LEFT JOIN {{parts/states}} ON json_type(state) = 'ARRAY'
)
SELECT field, count(*) FILTER (is_absent) AS absent, count(*) FILTER (NOT is_absent AND text IS NULL) AS "nulls",
       count(text) FILTER (converts) AS converted, count(text) FILTER (NOT converts) AS unconvertible
FROM outcomes
GROUP BY field
