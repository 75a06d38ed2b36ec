SELECT * FROM airports
WHERE api_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY api_id
    ORDER BY updated_at DESC, version DESC, name DESC, type DESC, traffic_type DESC, magnetic_declination DESC,
             country DESC, longitude DESC, latitude DESC, elevation_value DESC, elevation_unit DESC,
             elevation_reference_datum DESC, elevation_geoid_height DESC, elevation_hae DESC, ppr DESC,
             private DESC, skydive_activity DESC, winch_only DESC, created_at DESC, created_by DESC,
             updated_by DESC, geometry_type DESC
) = 1
