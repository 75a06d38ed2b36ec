SELECT * EXCLUDE (message_id, item_index) FROM {{parts/decoded_runways}}
