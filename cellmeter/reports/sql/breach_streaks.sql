WITH breaches AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY id ORDER BY hour_start)) AS run
    FROM user_hours JOIN quotas USING (id)
    WHERE usage > quota
)
SELECT id, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hour_count,
       max(usage) AS peak_usage, CAST(sum(usage - quota) AS BIGINT) AS excess_bytes
FROM breaches
GROUP BY id, run
