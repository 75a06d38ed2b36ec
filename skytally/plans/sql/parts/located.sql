-- The positions that lie on the globe.
SELECT * FROM positions WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
