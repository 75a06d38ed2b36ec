SELECT to_timestamp((floor(epoch(ingestion_time) / 300) - back) * 300) AS window_start,
       floor(latitude / 5)::BIGINT * 5 AS zone_lat, floor(longitude / 5)::BIGINT * 5 AS zone_lon,
       count(*) AS reports, avg(velocity) AS avg_velocity, max(velocity) AS max_velocity
FROM (SELECT *, unnest([0, 1]) AS back FROM {{parts/located}} WHERE isfinite(velocity))
GROUP BY ALL
