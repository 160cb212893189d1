WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ts, id, antenna_id, bytes, app) AS copy_number FROM charged_events
)
SELECT id, hour_start, count(*) FILTER (copy_number > 1) AS extra_rows, CAST(sum(bytes) AS BIGINT) AS metered_bytes,
       CAST(sum(bytes) FILTER (copy_number = 1) AS BIGINT) AS distinct_bytes,
       coalesce(metered_bytes > quota AND distinct_bytes <= quota, false) AS false_breach
FROM numbered LEFT JOIN quotas USING (id)
GROUP BY id, hour_start, quota
HAVING extra_rows > 0
