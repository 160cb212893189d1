SELECT hour_start AS "timestamp", key AS id, CAST(sum(bytes) AS BIGINT) AS value,
       dimension || '_bytes_total' AS type
FROM archive_keys
WHERE hour_start = TIMESTAMP '2024-02-29 19:00:00'
GROUP BY hour_start, dimension, key
