SELECT * FROM {{positions_decode}}
