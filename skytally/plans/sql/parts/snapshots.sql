-- Each snapshot message with its states, which are empty unless they are an array of arrays and nulls.
SELECT * EXCLUDE (elements),
       CASE WHEN len(list_filter(elements, lambda e: json_type(e) NOT IN ('ARRAY', 'NULL'))) = 0
            THEN elements ELSE [] END AS states,
       CASE WHEN json_type(doc, '$.time') IN ('BIGINT', 'UBIGINT')
            THEN to_timestamp((doc ->> '$.time')::BIGINT) END AS snapshot_time
FROM (SELECT *, CASE WHEN json_type(doc, '$.states') = 'ARRAY' THEN json_extract(doc, '$.states[*]') END AS elements
      FROM (SELECT *, CASE WHEN json_valid(json_value) THEN json_value END AS doc FROM position_messages))
