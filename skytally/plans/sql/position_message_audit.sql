SELECT message_id,
       CASE WHEN coalesce(json_value, '') = '' THEN 'empty'
            WHEN doc IS NULL THEN 'not_json'
            WHEN coalesce((doc -> '$.states')::VARCHAR, 'null') IN ('null', '[]') THEN 'no_states'
            WHEN len(states) = 0 THEN 'wrong_type'
            ELSE 'ok' END AS status,
       len(states) AS state_count,
       len(list_filter(states, lambda s: coalesce(json_type(s), 'NULL') = 'NULL')) AS null_states,
       len(list_filter(states, lambda s: json_type(s) = 'ARRAY' AND json_array_length(s) < 17)) AS short_states,
       CASE WHEN json_value IS NOT NULL THEN min(message_id) OVER (PARTITION BY json_value) END AS first_copy_id
FROM {{parts/snapshots}}
