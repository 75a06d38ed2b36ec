SELECT date_trunc('hour', ingestion_time) AS hour, origin_country, count(*) AS reports,
       count(*) FILTER (on_ground) AS on_ground_reports,
       avg(velocity) FILTER (isfinite(velocity)) AS avg_velocity, max(ingestion_time) AS last_seen
FROM (SELECT * FROM positions UNION ALL SELECT * FROM {{positions_decode}})
GROUP BY ALL
