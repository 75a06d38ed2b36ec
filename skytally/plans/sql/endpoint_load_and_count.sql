SELECT table_name, "rows" AS rows_before, rows_added, "rows" + rows_added AS rows_after
FROM {{table_row_counts}}
JOIN (SELECT 'positions' AS table_name, count(*) AS rows_added FROM {{parts/states}}
      UNION ALL SELECT 'airports', count(*) FROM {{parts/items}}
      UNION ALL SELECT 'runways', count(*) FROM {{parts/decoded_runways}}) USING (table_name)
