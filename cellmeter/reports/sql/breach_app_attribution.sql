WITH top_apps AS (
    SELECT id, hour_start, app AS top_app, CAST(sum(bytes) AS BIGINT) AS top_app_bytes
    FROM archive
    WHERE bytes IS NOT NULL
    GROUP BY id, hour_start, app
    QUALIFY row_number() OVER (PARTITION BY id, hour_start ORDER BY sum(bytes) DESC, app NULLS LAST) = 1
)
SELECT id, hour_start, usage, quota, top_app, top_app_bytes,
       CASE WHEN usage > 0 THEN top_app_bytes / usage END AS top_app_share, usage - top_app_bytes <= quota AS decisive
FROM user_hours JOIN quotas USING (id) JOIN top_apps USING (id, hour_start)
WHERE usage > quota
