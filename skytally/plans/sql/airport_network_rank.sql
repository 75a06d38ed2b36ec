WITH RECURSIVE links AS MATERIALIZED (
    SELECT from_api_id, to_api_id, trips / sum(trips) OVER (PARTITION BY from_api_id) AS share FROM {{route_counts}}
), nodes AS MATERIALIZED (
    SELECT api_id, count(*) OVER () AS n
    FROM (SELECT from_api_id AS api_id FROM links UNION SELECT to_api_id FROM links)
), shares AS MATERIALIZED (
    SELECT * FROM links
    UNION ALL
    SELECT api_id, api_id, 0 FROM nodes
    UNION ALL
    SELECT api_id, unnest((SELECT list(api_id) FROM nodes)), 1 / n
    FROM nodes ANTI JOIN links ON from_api_id = api_id
), scores AS (
    SELECT 0 AS iteration, api_id, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, to_api_id, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN shares ON from_api_id = api_id
    WHERE iteration < 20
    GROUP BY iteration, to_api_id, n
)
SELECT api_id, score FROM scores WHERE iteration = 20
