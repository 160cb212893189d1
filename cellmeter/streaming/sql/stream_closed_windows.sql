SELECT window_start AS "timestamp", key AS id, CAST(sum(bytes) AS BIGINT) AS value,
       dimension || '_total_bytes' AS type
FROM event_keys
WHERE window_start + INTERVAL 6 MINUTE <= (SELECT max(ts) FROM events)
GROUP BY window_start, dimension, key
