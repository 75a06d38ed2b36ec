SELECT * FROM {{runways_decode}}
