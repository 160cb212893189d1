WITH loads AS (
    SELECT antenna_id, CAST(ts AS DATE) AS usage_date, hour(ts) * 12 + minute(ts) // 5 AS slot,
           CAST(coalesce(sum(bytes), 0) AS BIGINT) AS window_bytes
    FROM events
    WHERE antenna_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT antenna_id, usage_date, count(window_bytes) AS active_windows,
       list_sort(list(coalesce(window_bytes, 0)))[274] AS p95_bytes, max(coalesce(window_bytes, 0)) AS peak_bytes,
       CAST(p95_bytes AS DOUBLE) * 8 / 300 AS p95_bits_per_second
FROM (SELECT DISTINCT antenna_id, usage_date FROM loads) CROSS JOIN range(288) AS slots(slot)
LEFT JOIN loads USING (antenna_id, usage_date, slot)
GROUP BY antenna_id, usage_date
