SELECT partition_id, msg_offset, ts AS "timestamp", id, antenna_id, bytes, app FROM messages
