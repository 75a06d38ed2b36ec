SELECT lag(ingestion_time) OVER snapshots AS gap_start, ingestion_time AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       lag(count(*)) OVER snapshots AS rows_before, count(*) AS rows_after
FROM positions
GROUP BY ingestion_time
WINDOW snapshots AS (ORDER BY ingestion_time)
QUALIFY gap_seconds > 60
