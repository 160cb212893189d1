SELECT CAST(hour_start AS DATE) AS usage_date, dimension, key AS id, count(*) AS row_count,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM archive_keys
WHERE hour_start < TIMESTAMP '2024-02-26'
GROUP BY usage_date, dimension, key
