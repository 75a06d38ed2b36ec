-- The map's default selection.
SELECT * FROM positions WHERE origin_country = 'Veldoria'
