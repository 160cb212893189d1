SELECT id, CAST(date_trunc('month', hour_start) AS DATE) AS month_start, quota,
       CAST(sum(usage) AS BIGINT) AS total_bytes, count(*) AS active_hours, max(usage) AS peak_usage,
       first(hour_start ORDER BY usage DESC, hour_start) AS peak_hour,
       CASE WHEN quota IS NOT NULL THEN count(*) FILTER (usage > quota) END AS breach_hours,
       CASE WHEN quota IS NOT NULL THEN CAST(sum(greatest(usage - quota, 0)) AS BIGINT) END AS excess_bytes
FROM user_hours LEFT JOIN quotas USING (id)
GROUP BY id, month_start, quota
