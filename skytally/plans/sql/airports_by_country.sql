SELECT country, count(*) AS total_airports FROM airports GROUP BY ALL ORDER BY total_airports DESC, country
