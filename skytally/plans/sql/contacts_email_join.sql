WITH arrays AS (
    SELECT file_id, json_extract(CASE WHEN json_valid(content) THEN content END, '$[*]') AS elements
    FROM contact_files
    WHERE file_type = 'json'
), people AS (
    SELECT file_id,
           try_cast(regexp_extract(person -> '$.id', '^-?\d+$') AS BIGINT) AS id,
           CASE json_type(person, '$.nom') WHEN 'VARCHAR' THEN person ->> '$.nom' END AS nom,
           CASE json_type(person, '$.prenom') WHEN 'VARCHAR' THEN person ->> '$.prenom' END AS prenom,
           CASE json_type(person, '$.email') WHEN 'VARCHAR' THEN person ->> '$.email' END AS email,
           try_cast(regexp_extract(person -> '$.age', '^-?\d+$') AS BIGINT) AS age,
           CASE json_type(person, '$.ville') WHEN 'VARCHAR' THEN person ->> '$.ville' END AS ville
    FROM (SELECT file_id, unnest(elements) AS person FROM arrays
          WHERE len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) = len(elements))
), emails AS (
    SELECT fields[1]::BIGINT AS id, fields[2] AS csv_email
    FROM (SELECT file_id, string_split(unnest(regexp_split_to_array(content, '\r?\n')[2:]), ',') AS fields
          FROM contact_files WHERE file_type = 'csv')
    WHERE len(fields) = 2 AND regexp_full_match(fields[1], '-?\d+') AND fields[2] != ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, csv_email DESC) = 1
)
SELECT * FROM people LEFT JOIN emails USING (id)
