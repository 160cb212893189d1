SELECT id, max(ts) AS last_seen, first(antenna_id ORDER BY ts DESC, antenna_id DESC NULLS LAST) AS last_antenna_id,
       count(*) AS event_count, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM events
WHERE id IS NOT NULL AND ts IS NOT NULL
GROUP BY id
