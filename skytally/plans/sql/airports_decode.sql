SELECT * EXCLUDE (message_id, item_index, item) FROM {{parts/decoded_items}}
