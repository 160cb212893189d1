WITH sightings AS (
    SELECT DISTINCT antenna_id, ts
    FROM events
    WHERE antenna_id IS NOT NULL AND ts BETWEEN received_at - INTERVAL 7 DAY AND received_at + INTERVAL 7 DAY
)
SELECT antenna_id, ts AS silent_from, coalesce(lead(ts) OVER life, max(ts) OVER ()) AS silent_until,
       (epoch_us(silent_until) - epoch_us(ts)) // 1000000 AS silent_seconds, lead(ts) OVER life IS NULL AS ongoing
FROM sightings
WINDOW life AS (PARTITION BY antenna_id ORDER BY ts)
QUALIFY silent_seconds >= 6 * 3600
