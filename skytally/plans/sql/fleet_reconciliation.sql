SELECT address AS icao24,
       CASE WHEN entries IS NULL THEN 'unlisted' WHEN reports IS NULL THEN 'never_seen' ELSE 'matched' END AS status,
       coalesce(reports, 0) AS reports, coalesce(entries, 0) AS entries, last_seen
FROM (SELECT lower(trim(icao24, ' ')) AS address, count(*) AS reports, max(ingestion_time) AS last_seen
      FROM positions GROUP BY ALL)
FULL JOIN (SELECT lower(trim(icao24, ' ')) AS address, count(*) AS entries FROM aircraft_refs GROUP BY ALL)
USING (address)
WHERE address != ''
