SELECT DISTINCT runways.*, name AS airport_name, country, longitude, latitude
FROM runways
JOIN (SELECT * FROM airports
      QUALIFY row_number() OVER (PARTITION BY api_id ORDER BY updated_at DESC, version DESC, name DESC, country DESC,
                                 longitude DESC, latitude DESC) = 1) ON api_id = airport_api_id
