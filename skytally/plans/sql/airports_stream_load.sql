SELECT * FROM {{airports_decode}}
