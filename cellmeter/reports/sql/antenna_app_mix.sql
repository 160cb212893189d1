WITH pairs AS (
    SELECT antenna_id, app, CAST(sum(bytes) AS BIGINT) AS total_bytes, count(DISTINCT id) AS active_users
    FROM usage_archive
    WHERE antenna_id IS NOT NULL AND app IS NOT NULL AND bytes > 0
    GROUP BY ALL
)
SELECT *, total_bytes / sum(total_bytes) OVER (PARTITION BY antenna_id) AS antenna_share,
       antenna_share / (sum(total_bytes) OVER (PARTITION BY app) / sum(total_bytes) OVER ()) AS lift
FROM pairs
