WITH latest AS (
    SELECT * FROM updates QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT id, antenna_id, bytes, app, year, month, day, hour
FROM usage_archive ANTI JOIN (SELECT id FROM latest WHERE is_deleted) USING (id)
