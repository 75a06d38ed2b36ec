SELECT 'positions' AS table_name, count(*) AS "rows" FROM positions
UNION ALL SELECT 'airports', count(*) FROM airports
UNION ALL SELECT 'runways', count(*) FROM runways
