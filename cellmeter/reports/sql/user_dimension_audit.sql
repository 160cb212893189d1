WITH accounts AS (SELECT *, nullif(lower(trim(email, ' ')), '') AS mailbox FROM user_metadata),
findings AS (
    SELECT id, 'null_id' AS problem FROM accounts WHERE id IS NULL
    UNION ALL
    SELECT id, 'repeated_id' FROM accounts WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) > 1
    UNION ALL
    SELECT id, 'conflicting_quota' FROM accounts WHERE id IS NOT NULL
    QUALIFY count(DISTINCT quota) OVER (PARTITION BY id) > 1
    UNION ALL
    SELECT id, 'missing_quota' FROM accounts WHERE quota IS NULL
    UNION ALL
    SELECT id, 'nonpositive_quota' FROM accounts WHERE quota <= 0
    UNION ALL
    SELECT id, 'missing_email' FROM accounts WHERE mailbox IS NULL
    UNION ALL
    SELECT id, 'shared_email' FROM accounts WHERE id IS NOT NULL AND mailbox IS NOT NULL
    QUALIFY count(DISTINCT id) OVER (PARTITION BY mailbox) > 1
)
SELECT id, problem, count(*) AS row_count FROM findings GROUP BY ALL
