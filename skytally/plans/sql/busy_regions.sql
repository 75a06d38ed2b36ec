WITH RECURSIVE busy AS (
    SELECT floor(4 * latitude)::BIGINT AS cell_y, (floor(4 * longitude)::BIGINT + 720) % 1440 - 720 AS cell_x,
           count(DISTINCT icao24) AS aircraft
    FROM {{parts/located}}
    GROUP BY ALL
    HAVING aircraft >= 3
), links AS (
    SELECT a.cell_y AS y, a.cell_x AS x, b.cell_y AS next_y, b.cell_x AS next_x
    FROM busy a JOIN busy b ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
    WHERE abs(a.cell_x - b.cell_x) IN (0, 1, 1439)
), reached AS (
    SELECT cell_y, cell_x, aircraft, cell_y AS y, cell_x AS x FROM busy
    UNION
    SELECT cell_y, cell_x, aircraft, next_y, next_x FROM reached JOIN links USING (y, x)
)
SELECT cell_y, cell_x, aircraft, min([y, x])[1] AS region_y, min([y, x])[2] AS region_x, count(*) AS region_cells
FROM reached
GROUP BY ALL
