SELECT 100 * avg((on_ground IS TRUE)::INTEGER) AS avg_onground_ratio FROM positions
