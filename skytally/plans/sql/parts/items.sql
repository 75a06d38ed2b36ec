-- Every element of every airport page's items.
SELECT message_id, received_at, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS item_index
FROM (SELECT *, CASE WHEN json_type(doc, '$.items') = 'ARRAY' THEN json_extract(doc, '$.items[*]') END AS items
      FROM (SELECT *, CASE WHEN json_valid(json_value) THEN json_value END AS doc FROM airport_messages))
