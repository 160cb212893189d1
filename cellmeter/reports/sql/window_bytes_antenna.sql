SELECT window_start AS "timestamp", key AS id, CAST(sum(bytes) AS BIGINT) AS value,
       dimension || '_total_bytes' AS type
FROM event_keys
WHERE dimension = 'antenna'
GROUP BY window_start, dimension, key
