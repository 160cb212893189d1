WITH needs AS (
    SELECT id, quota AS current_quota, count(*) AS active_hours,
           list(usage ORDER BY usage)[(95 * count(*) + 99) // 100] AS p95_usage
    FROM user_hours JOIN quotas USING (id)
    GROUP BY id, quota
)
SELECT *, (SELECT min(quota) FROM user_metadata WHERE quota > 0 AND quota >= p95_usage) AS suggested_quota
FROM needs
