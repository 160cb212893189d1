WITH hours AS (
    SELECT antenna_id, hour_start, hour, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
    FROM archive
    WHERE antenna_id IS NOT NULL AND hour_start IS NOT NULL
    GROUP BY ALL
),
compared AS (SELECT *, quantile_disc(total_bytes, 0.5) OVER (PARTITION BY antenna_id, hour) AS usual_bytes FROM hours)
SELECT antenna_id, hour_start, total_bytes, usual_bytes,
       quantile_disc(abs(total_bytes - usual_bytes), 0.5) OVER peers AS spread_bytes
FROM compared
WINDOW peers AS (PARTITION BY antenna_id, hour)
QUALIFY count(*) OVER peers >= 7 AND spread_bytes > 0 AND total_bytes - usual_bytes > 20 * spread_bytes
