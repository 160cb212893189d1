WITH hours AS (
    SELECT antenna_id, CAST(hour_start AS DATE) AS usage_date, hour AS busy_hour,
           CAST(coalesce(sum(bytes), 0) AS BIGINT) AS busy_bytes, count(DISTINCT id) AS busy_users
    FROM archive
    WHERE antenna_id IS NOT NULL AND hour_start IS NOT NULL
    GROUP BY ALL
)
SELECT *, CAST(sum(busy_bytes) OVER (PARTITION BY antenna_id, usage_date) AS BIGINT) AS day_bytes,
       CASE WHEN day_bytes > 0 THEN busy_bytes / day_bytes END AS busy_share
FROM hours
QUALIFY row_number() OVER (PARTITION BY antenna_id, usage_date ORDER BY busy_bytes DESC, busy_hour) = 1
