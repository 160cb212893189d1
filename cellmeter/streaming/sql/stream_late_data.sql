SELECT window_start AS "timestamp", key AS id, CAST(sum(bytes) AS BIGINT) AS value,
       dimension || '_total_bytes' AS type
FROM event_keys JOIN seen_before_date ON received_date = CAST(received_at AS DATE)
WHERE (seen IS NULL OR window_start + INTERVAL 6 MINUTE > seen)
  AND window_start + INTERVAL 6 MINUTE <= (SELECT max(ts) FROM events)
GROUP BY window_start, dimension, key
