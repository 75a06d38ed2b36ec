SELECT zoom, least(floor(2 ** zoom * (longitude + 180) / 360), 2 ** zoom - 1)::BIGINT AS tile_x,
       floor(2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::BIGINT AS tile_y, count(*) AS reports
FROM (SELECT latitude, longitude, unnest(range(13)) AS zoom FROM {{parts/located}} WHERE abs(latitude) <= 85)
GROUP BY ALL
