SELECT from_api_id, to_api_id, count(*) AS trips, count(DISTINCT icao24) AS aircraft, avg(seconds) AS avg_seconds
FROM {{parts/trips}}
GROUP BY ALL
