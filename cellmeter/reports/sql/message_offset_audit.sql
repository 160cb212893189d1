SELECT partition_id, msg_offset + 1 AS first_missing, lead(msg_offset) OVER log - 1 AS last_missing,
       lead(msg_offset) OVER log - msg_offset - 1 AS missing_count,
       received_at AS received_before, lead(received_at) OVER log AS received_after
FROM message_bodies
WINDOW log AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing_count > 0
