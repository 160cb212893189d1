SELECT TIMESTAMP '2024-03-04 06:17:45.25' AS "timestamp", key AS id, CAST(sum(bytes) AS BIGINT) AS value,
       dimension || '_bytes_total' AS type
FROM archive_keys
GROUP BY dimension, key
