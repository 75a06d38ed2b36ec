WITH RECURSIVE places AS {{parts/places}}, links AS (
    SELECT a.api_id AS member, b.api_id AS neighbour
    FROM places a JOIN places b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
    WHERE 2 * 6371 * asin(sqrt(
              sin(radians(b.latitude - a.latitude) / 2) ** 2
              + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
          )) <= 1
), reached AS (
    SELECT api_id, api_id AS member FROM places
    UNION
    SELECT api_id, neighbour FROM reached JOIN links USING (member)
)
SELECT api_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY api_id
