SELECT DISTINCT origin_country FROM positions ORDER BY ALL
