WITH windows AS (
    SELECT id, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(earlier) AS window_start,
           CAST(sum(bytes) AS BIGINT) AS usage
    FROM charged_events, range(0, 60, 5) AS steps(earlier)
    GROUP BY ALL
)
SELECT id, quota, count(*) AS breaching_windows, max(usage) AS peak_usage,
       first(window_start ORDER BY usage DESC, window_start) AS peak_start,
       bool_and(minute(window_start) <> 0) AS missed_by_hourly
FROM windows JOIN quotas USING (id)
WHERE usage > quota
GROUP BY id, quota
