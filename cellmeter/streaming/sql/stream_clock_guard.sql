WITH delivered AS (
    SELECT *, received_at < TIMESTAMP '2024-03-12 12:00:00' AS in_first
    FROM message_keys
    WHERE dimension = 'antenna' AND ts <= received_at + INTERVAL 5 MINUTE
)
SELECT window_start AS "timestamp", key AS id, CAST(sum(bytes) AS BIGINT) AS value,
       dimension || '_total_bytes' AS type
FROM delivered
WHERE (in_first OR coalesce(window_start + INTERVAL 6 MINUTE > (SELECT max(ts) FROM delivered WHERE in_first), true))
  AND window_start + INTERVAL 6 MINUTE <= (SELECT max(ts) FROM delivered)
GROUP BY window_start, dimension, key
