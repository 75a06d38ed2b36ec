SELECT date_trunc('minute', received_at) AS minute, count(*) AS messages, sum(state_count)::BIGINT AS states,
       count(*) FILTER (state_count = 0) AS empty_messages, count(*) FILTER (delay > 30) AS late_messages,
       max(delay) AS max_delay_seconds
FROM (SELECT received_at, len(states) AS state_count, (epoch_us(received_at) - epoch_us(snapshot_time)) / 1e6 AS delay
      FROM {{parts/snapshots}})
GROUP BY ALL
