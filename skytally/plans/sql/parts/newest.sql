-- The newest snapshot.
SELECT * FROM positions WHERE ingestion_time = (SELECT max(ingestion_time) FROM positions)
