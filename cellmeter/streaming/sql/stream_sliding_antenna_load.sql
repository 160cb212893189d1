SELECT time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(earlier) AS window_start, antenna_id, count(*) AS event_count,
       CAST(sum(bytes) AS BIGINT) AS total_bytes, CAST(sum(bytes) AS DOUBLE) * 8 / 900 AS bits_per_second
FROM events, (VALUES (0), (5), (10)) AS steps(earlier)
WHERE window_start + INTERVAL 16 MINUTE <= (SELECT max(ts) FROM events)
GROUP BY window_start, antenna_id
