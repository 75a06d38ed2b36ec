SELECT message_id, item_index, api_id,
       CASE WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN coalesce(api_id, '') = '' THEN 'no_id'
            WHEN (abs(longitude) <= 180 AND abs(latitude) <= 90) IS NOT TRUE THEN 'bad_coordinates'
            WHEN updated_at IS NULL THEN 'bad_updated_at' END AS reason
FROM {{parts/decoded_items}}
WHERE reason IS NOT NULL
