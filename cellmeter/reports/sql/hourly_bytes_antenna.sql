SELECT hour_start AS "timestamp", key AS id, CAST(sum(bytes) AS BIGINT) AS value,
       dimension || '_bytes_total' AS type
FROM archive_keys
WHERE dimension = 'antenna' AND hour_start IS NOT NULL
GROUP BY hour_start, dimension, key
