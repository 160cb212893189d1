SELECT ts AS "timestamp", id, antenna_id, bytes, app, received_at, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start
FROM events JOIN seen_before_date ON received_date = CAST(received_at AS DATE)
WHERE window_start + INTERVAL 6 MINUTE <= seen
