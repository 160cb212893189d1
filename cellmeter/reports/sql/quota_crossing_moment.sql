WITH running AS (
    SELECT *, sum(bytes) OVER (PARTITION BY id, hour_start ORDER BY ts) AS so_far,
           sum(bytes) OVER (PARTITION BY id, hour_start) AS hour_total
    FROM charged_events
)
SELECT id, hour_start, quota, min(ts) AS crossed_at, CAST(arg_min(so_far, ts) AS BIGINT) AS usage_at_crossing,
       CAST(arg_min(hour_total - so_far, ts) AS BIGINT) AS bytes_after
FROM running JOIN quotas USING (id)
WHERE so_far > quota
GROUP BY id, hour_start, quota
