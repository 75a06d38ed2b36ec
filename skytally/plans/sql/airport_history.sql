WITH revisions AS (
    SELECT api_id, updated_at, name, country, private, longitude, latitude
    FROM airports
    WHERE api_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY api_id, updated_at ORDER BY version DESC, name DESC, country DESC,
                               private DESC, longitude DESC, latitude DESC) = 1
), changes AS (
    SELECT * FROM revisions
    QUALIFY struct_pack(name, country, private, longitude, latitude) IS DISTINCT FROM
            lag(struct_pack(name, country, private, longitude, latitude)) OVER (PARTITION BY api_id ORDER BY updated_at)
)
SELECT api_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY api_id ORDER BY updated_at) AS valid_to,
       valid_to IS NULL AS is_current, name, country, private, longitude, latitude
FROM changes
