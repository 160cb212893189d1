WITH daily AS (
    SELECT CAST(hour_start AS DATE) AS usage_date, app, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes,
           sum(sum(bytes)) OVER (PARTITION BY usage_date) AS day_bytes
    FROM archive
    WHERE hour_start IS NOT NULL
    GROUP BY usage_date, app
)
SELECT d.usage_date, d.app, d.total_bytes, CASE WHEN d.day_bytes > 0 THEN d.total_bytes / d.day_bytes END AS day_share,
       w.total_bytes AS week_ago_bytes,
       CASE WHEN w.total_bytes > 0 THEN (d.total_bytes - w.total_bytes) / w.total_bytes END AS growth
FROM daily AS d LEFT JOIN daily AS w ON w.usage_date = d.usage_date - 7 AND w.app IS NOT DISTINCT FROM d.app
