WITH spread AS (
    SELECT grain, all_apps, id, bytes, CASE WHEN NOT all_apps THEN app END AS app,
           CAST(CASE grain WHEN 'hour' THEN hour_start
                           WHEN 'day' THEN date_trunc('day', hour_start)
                           WHEN 'month' THEN date_trunc('month', hour_start) END AS TIMESTAMP) AS period_start
    FROM archive, (VALUES ('hour'), ('day'), ('month'), ('all')) AS grains(grain),
         (VALUES (true), (false)) AS scopes(all_apps)
    WHERE hour_start IS NOT NULL
)
SELECT grain, period_start, all_apps, app, count(*) AS row_count, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       count(DISTINCT id) AS active_users
FROM spread
GROUP BY ALL
