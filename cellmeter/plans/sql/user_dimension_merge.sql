WITH latest AS (
    SELECT * FROM updates QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT id, name, email, quota FROM user_metadata ANTI JOIN latest USING (id)
UNION ALL
SELECT id, name, email, quota FROM latest WHERE NOT is_deleted
