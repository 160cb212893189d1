WITH used AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY id ORDER BY ts) + INTERVAL 10 MINUTE, true) AS opens
    FROM events
    WHERE id IS NOT NULL AND ts IS NOT NULL
)
SELECT id, min(ts) AS first_event, max(ts) AS last_event, count(*) AS event_count,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM (SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY id ORDER BY ts) AS session_number FROM used)
GROUP BY id, session_number
HAVING max(ts) + INTERVAL 11 MINUTE <= (SELECT max(ts) FROM used)
