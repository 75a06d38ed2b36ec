WITH RECURSIVE routes AS MATERIALIZED {{route_counts}}, reached(api_id, hops) USING KEY (api_id) AS (
    (SELECT from_api_id, 0::BIGINT FROM routes GROUP BY from_api_id ORDER BY sum(trips) DESC, from_api_id LIMIT 1)
    UNION ALL
    SELECT DISTINCT to_api_id, hops + 1
    FROM reached JOIN routes ON from_api_id = api_id
    WHERE to_api_id NOT IN (SELECT api_id FROM recurring.reached)
)
SELECT * FROM reached
