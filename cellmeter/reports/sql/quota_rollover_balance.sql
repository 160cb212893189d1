WITH RECURSIVE active AS (
    SELECT *, row_number() OVER life AS position,
           coalesce(date_diff('hour', lag(hour_start) OVER life, hour_start) - 1, 0) AS idle_hours
    FROM user_hours JOIN quotas USING (id)
    WHERE quota > 0
    WINDOW life AS (PARTITION BY id ORDER BY hour_start)
),
ledger(id, position, available, credit_after) AS (
    SELECT id, CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT) FROM quotas
    UNION ALL
    SELECT a.id, a.position, least(l.credit_after + idle_hours * quota, 3 * quota) + quota AS in_hand,
           least(greatest(in_hand - usage, 0), 3 * quota)
    FROM ledger AS l JOIN active AS a ON a.id = l.id AND a.position = l.position + 1
)
SELECT id, hour_start, usage, available, greatest(usage - available, 0) AS excess_bytes, credit_after
FROM active JOIN ledger USING (id, position)
