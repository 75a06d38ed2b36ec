-- Every item with its airport columns. A value read as JSON text keeps its quotes, so quoted numbers fail.
SELECT message_id, item_index, item,
       CASE json_type(item, '$._id') WHEN 'VARCHAR' THEN item ->> '$._id' END AS api_id,
       CASE json_type(item, '$.name') WHEN 'VARCHAR' THEN item ->> '$.name' END AS name,
       try_cast(regexp_extract(item -> '$.type', '^-?\d+$') AS BIGINT) AS type,
       nullif(regexp_extract(item -> '$.trafficType', '^\[(-?\d+|null|,)*\]$'), '') AS traffic_type,
       try_cast((item -> '$.magneticDeclination')::VARCHAR AS DOUBLE) AS magnetic_declination,
       CASE json_type(item, '$.country') WHEN 'VARCHAR' THEN item ->> '$.country' END AS country,
       try_cast((item -> '$.geometry.coordinates[0]')::VARCHAR AS DOUBLE) AS longitude,
       try_cast((item -> '$.geometry.coordinates[1]')::VARCHAR AS DOUBLE) AS latitude,
       try_cast((item -> '$.elevation.value')::VARCHAR AS DOUBLE) AS elevation_value,
       try_cast(regexp_extract(item -> '$.elevation.unit', '^-?\d+$') AS BIGINT) AS elevation_unit,
       try_cast(regexp_extract(item -> '$.elevation.referenceDatum', '^-?\d+$') AS BIGINT) AS elevation_reference_datum,
       try_cast((item -> '$.elevationGeoid.geoidHeight')::VARCHAR AS DOUBLE) AS elevation_geoid_height,
       try_cast((item -> '$.elevationGeoid.hae')::VARCHAR AS DOUBLE) AS elevation_hae,
       try_cast(regexp_extract(item -> '$.ppr', '^(true|false)$') AS BOOLEAN) AS ppr,
       try_cast(regexp_extract(item -> '$.private', '^(true|false)$') AS BOOLEAN) AS private,
       try_cast(regexp_extract(item -> '$.skydiveActivity', '^(true|false)$') AS BOOLEAN) AS skydive_activity,
       try_cast(regexp_extract(item -> '$.winchOnly', '^(true|false)$') AS BOOLEAN) AS winch_only,
       try_cast(regexp_extract(item ->> '$.createdAt', '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$') AS TIMESTAMPTZ)
           AS created_at,
       try_cast(regexp_extract(item ->> '$.updatedAt', '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$') AS TIMESTAMPTZ)
           AS updated_at,
       CASE json_type(item, '$.createdBy') WHEN 'VARCHAR' THEN item ->> '$.createdBy' END AS created_by,
       CASE json_type(item, '$.updatedBy') WHEN 'VARCHAR' THEN item ->> '$.updatedBy' END AS updated_by,
       try_cast(regexp_extract(item -> '$.__v', '^-?\d+$') AS BIGINT) AS version,
       CASE json_type(item, '$.geometry.type') WHEN 'VARCHAR' THEN item ->> '$.geometry.type' END AS geometry_type
FROM {{parts/items}}
