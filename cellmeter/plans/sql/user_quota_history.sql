WITH states AS (
    SELECT id, CAST(NULL AS TIMESTAMP) AS valid_from, true AS is_open, quota FROM quotas
    UNION ALL
    SELECT id, changed_at, NOT is_deleted, CASE WHEN NOT is_deleted THEN quota END
    FROM updates
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY update_id DESC) = 1
),
turns AS (
    SELECT * FROM states
    WINDOW life AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
    QUALIFY lag(is_open) OVER life IS DISTINCT FROM is_open OR lag(quota) OVER life IS DISTINCT FROM quota
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to, quota
FROM turns
QUALIFY is_open
