SELECT date_trunc('hour', ingestion_time) AS hour, (ingestion_time AT TIME ZONE 'UTC')::DATE AS ingestion_date,
       count(*) AS row_count, count(DISTINCT icao24) AS aircraft,
       count(*) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS located
FROM (SELECT * FROM positions UNION ALL SELECT * FROM {{positions_decode}})
GROUP BY ALL
