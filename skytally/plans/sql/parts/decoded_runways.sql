-- Every runway of every item, decoded.
SELECT message_id, item_index, api_id AS airport_api_id,
       CASE json_type(runway, '$._id') WHEN 'VARCHAR' THEN runway ->> '$._id' END AS runway_api_id,
       CASE json_type(runway, '$.designator') WHEN 'VARCHAR' THEN runway ->> '$.designator' END AS designator,
       try_cast((runway -> '$.trueHeading')::VARCHAR AS DOUBLE) AS true_heading,
       try_cast(regexp_extract(runway -> '$.alignedTrueNorth', '^(true|false)$') AS BOOLEAN) AS aligned_true_north,
       try_cast(regexp_extract(runway -> '$.operations', '^-?\d+$') AS BIGINT) AS operations,
       try_cast(regexp_extract(runway -> '$.mainRunway', '^(true|false)$') AS BOOLEAN) AS main_runway,
       try_cast(regexp_extract(runway -> '$.turnDirection', '^-?\d+$') AS BIGINT) AS turn_direction,
       try_cast(regexp_extract(runway -> '$.takeOffOnly', '^(true|false)$') AS BOOLEAN) AS take_off_only,
       try_cast(regexp_extract(runway -> '$.landingOnly', '^(true|false)$') AS BOOLEAN) AS landing_only,
       nullif(regexp_extract(runway -> '$.surface.composition', '^\[(-?\d+|null|,)*\]$'), '') AS surface_composition,
       try_cast(regexp_extract(runway -> '$.surface.mainComposite', '^-?\d+$') AS BIGINT) AS surface_main_composite,
       try_cast(regexp_extract(runway -> '$.surface.condition', '^-?\d+$') AS BIGINT) AS surface_condition,
       try_cast((runway -> '$.dimension.length.value')::VARCHAR AS DOUBLE) AS length_value,
       try_cast(regexp_extract(runway -> '$.dimension.length.unit', '^-?\d+$') AS BIGINT) AS length_unit,
       try_cast((runway -> '$.dimension.width.value')::VARCHAR AS DOUBLE) AS width_value,
       try_cast(regexp_extract(runway -> '$.dimension.width.unit', '^-?\d+$') AS BIGINT) AS width_unit,
       try_cast((runway -> '$.declaredDistance.tora.value')::VARCHAR AS DOUBLE) AS tora_value,
       try_cast(regexp_extract(runway -> '$.declaredDistance.tora.unit', '^-?\d+$') AS BIGINT) AS tora_unit,
       try_cast((runway -> '$.declaredDistance.lda.value')::VARCHAR AS DOUBLE) AS lda_value,
       try_cast(regexp_extract(runway -> '$.declaredDistance.lda.unit', '^-?\d+$') AS BIGINT) AS lda_unit,
       try_cast(regexp_extract(runway -> '$.pilotCtrlLighting', '^(true|false)$') AS BOOLEAN) AS pilot_ctrl_lighting
FROM (SELECT message_id, item_index, api_id, unnest(json_extract(item, '$.runways[*]')) AS runway
      FROM {{parts/decoded_items}}
      WHERE json_type(item, '$.runways') = 'ARRAY')
