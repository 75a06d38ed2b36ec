SELECT * EXCLUDE (message_id, state_index, snapshot_time, state) FROM {{parts/states}}
