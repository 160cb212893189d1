SELECT partition_id, msg_offset,
       CASE WHEN malformed THEN 'malformed'
            WHEN ts IS NULL THEN 'bad_timestamp'
            WHEN id IS NULL THEN 'bad_id'
            WHEN antenna_id IS NULL THEN 'bad_antenna_id'
            WHEN bytes IS NULL THEN 'bad_bytes'
            WHEN app IS NULL THEN 'bad_app' END AS reason
FROM messages
WHERE reason IS NOT NULL
