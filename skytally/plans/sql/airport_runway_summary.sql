SELECT api_id, name, country, count(DISTINCT runway_api_id) AS runway_count,
       max(length_value * CASE length_unit WHEN 0 THEN 1 WHEN 1 THEN 0.3048 END)
           FILTER (isfinite(length_value) AND length_value > 0) AS longest_m,
       bool_or(pilot_ctrl_lighting IS TRUE) AS lighted
FROM (SELECT * FROM airports WHERE api_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY api_id ORDER BY updated_at DESC, version DESC, name DESC, country DESC) = 1)
LEFT JOIN runways ON airport_api_id = api_id
GROUP BY ALL
