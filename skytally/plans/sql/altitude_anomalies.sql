SELECT *, 'baro_geo_mismatch' AS reason FROM positions
WHERE isfinite(baro_altitude) AND isfinite(geo_altitude) AND abs(baro_altitude - geo_altitude) > 300
UNION ALL
SELECT *, 'high_on_ground' FROM positions WHERE on_ground AND isfinite(baro_altitude) AND baro_altitude > 5000
UNION ALL
SELECT *, 'below_floor' FROM positions
WHERE isfinite(baro_altitude) AND baro_altitude < -500 OR isfinite(geo_altitude) AND geo_altitude < -500
