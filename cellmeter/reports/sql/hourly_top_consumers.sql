WITH sums AS (
    SELECT hour_start, dimension, key, CAST(sum(bytes) AS BIGINT) AS total_bytes,
           sum(sum(bytes)) OVER (PARTITION BY hour_start, dimension) AS hour_bytes
    FROM archive_keys
    WHERE bytes IS NOT NULL AND hour_start IS NOT NULL
    GROUP BY hour_start, dimension, key
)
SELECT hour_start, dimension,
       CAST(row_number() OVER (PARTITION BY hour_start, dimension ORDER BY total_bytes DESC, key) AS INT) AS place,
       key AS id, total_bytes, CASE WHEN hour_bytes > 0 THEN total_bytes / hour_bytes END AS hour_share
FROM sums
WHERE key IS NOT NULL
QUALIFY place <= 10
