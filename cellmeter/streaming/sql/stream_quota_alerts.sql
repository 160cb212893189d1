SELECT id, hour_start, min(received_at) AS alerted_at, CAST(arg_min(so_far, received_at) AS BIGINT) AS usage, quota
FROM (SELECT *, sum(bytes) OVER (PARTITION BY id, hour_start ORDER BY received_at) AS so_far FROM charged_events)
JOIN quotas USING (id)
WHERE so_far > quota
GROUP BY id, hour_start, quota
