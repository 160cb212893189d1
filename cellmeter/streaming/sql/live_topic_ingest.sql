WITH backlog AS (
    SELECT partition_id, max(msg_offset) AS newest FROM messages WHERE received_at < '2024-03-11 01:00' GROUP BY ALL
),
credible AS (
    SELECT *, CAST(received_at AS DATE) AS received_date
    FROM message_keys LEFT JOIN backlog USING (partition_id)
    WHERE ts <= received_at + INTERVAL 5 MINUTE AND (newest IS NULL OR msg_offset > newest)
),
deliveries AS (
    SELECT received_date,
           max(max(ts)) OVER (ORDER BY received_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM credible
    GROUP BY received_date
)
SELECT window_start AS "timestamp", key AS id, CAST(sum(bytes) AS BIGINT) AS value,
       dimension || '_total_bytes' AS type
FROM credible JOIN deliveries USING (received_date)
WHERE (seen IS NULL OR window_start + INTERVAL 6 MINUTE > seen)
  AND window_start + INTERVAL 6 MINUTE <= (SELECT max(ts) FROM credible)
GROUP BY window_start, dimension, key
