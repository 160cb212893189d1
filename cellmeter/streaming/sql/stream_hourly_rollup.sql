SELECT date_trunc('hour', ts) AS "timestamp", key AS id, CAST(sum(bytes) AS BIGINT) AS value,
       dimension || '_bytes_total' AS type
FROM event_keys
WHERE date_trunc('hour', ts) + INTERVAL 61 MINUTE <= (SELECT max(ts) FROM events)
GROUP BY date_trunc('hour', ts), dimension, key
