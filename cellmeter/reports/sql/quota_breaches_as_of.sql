WITH judged AS (
    SELECT h.id, hour_start, usage,
           CASE WHEN u.update_id IS NULL THEN q.quota WHEN NOT u.is_deleted THEN u.quota END AS quota
    FROM user_hours AS h
    LEFT JOIN quotas AS q ON q.id = h.id
    LEFT JOIN updates AS u ON u.id = h.id AND u.changed_at <= h.hour_start
    QUALIFY row_number() OVER (PARTITION BY h.id, hour_start ORDER BY u.changed_at DESC, u.update_id DESC) = 1
)
SELECT * FROM judged WHERE usage > quota
