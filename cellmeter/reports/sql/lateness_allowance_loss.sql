WITH used AS (
    SELECT bytes, seen, time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end
    FROM events JOIN seen_before_minute ON received_minute = date_trunc('minute', received_at)
    WHERE ts IS NOT NULL
)
SELECT allowance_minutes, count(window_end) AS dropped_events, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS dropped_bytes,
       count(window_end) / (SELECT nullif(count(*), 0) FROM used) AS dropped_share
FROM (VALUES (1), (5), (15), (60), (360), (1440)) AS allowances(allowance_minutes)
LEFT JOIN used ON window_end + to_minutes(allowance_minutes) <= seen
GROUP BY allowance_minutes
