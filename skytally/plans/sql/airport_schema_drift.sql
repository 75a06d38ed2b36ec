WITH objects AS (SELECT * FROM {{parts/items}} WHERE json_type(item) = 'OBJECT')
SELECT field,
       field IN ('_id', 'name', 'type', 'trafficType', 'magneticDeclination', 'country', 'geometry', 'elevation',
                 'elevationGeoid', 'ppr', 'private', 'skydiveActivity', 'winchOnly', 'runways', 'createdAt',
                 'updatedAt', 'createdBy', 'updatedBy', '__v') AS declared,
       count(*) AS items, count(*) / (SELECT count(*) FROM objects) AS share, min(received_at) AS first_seen
FROM (SELECT received_at, unnest(list_distinct(json_keys(item))) AS field FROM objects)
GROUP BY field
