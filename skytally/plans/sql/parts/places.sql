-- Where each airport stands.
SELECT *
FROM (SELECT api_id, latitude, longitude FROM airports WHERE api_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY api_id
                                 ORDER BY updated_at DESC, version DESC, latitude DESC, longitude DESC) = 1)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
