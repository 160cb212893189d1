SELECT ts AS "timestamp", id, antenna_id, bytes, app, min(received_at) AS received_at
FROM events
GROUP BY ts, id, antenna_id, bytes, app
