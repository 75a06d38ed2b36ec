WITH newest AS (
    SELECT api_id, message_id, item_index
    FROM {{parts/decoded_items}}
    WHERE api_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY api_id
                               ORDER BY updated_at DESC, version DESC, message_id DESC, item_index DESC) = 1
)
SELECT * FROM runways WHERE airport_api_id IS NOT NULL AND airport_api_id NOT IN (SELECT api_id FROM newest)
UNION
SELECT * EXCLUDE (message_id, item_index)
FROM {{parts/decoded_runways}} SEMI JOIN newest USING (message_id, item_index)
