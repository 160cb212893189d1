SELECT id, count(*) AS event_count, count(*) FILTER (is_fast) AS fast_events,
       count(*) FILTER (is_reset) AS reset_events,
       max(epoch_us(ts) - epoch_us(received_at)) FILTER (is_fast) // 1000000 AS greatest_lead_seconds,
       max(received_at) FILTER (is_fast OR is_reset) AS last_wrong_at
FROM (SELECT *, ts > received_at + INTERVAL 1 MINUTE AS is_fast, ts < received_at - INTERVAL 7 DAY AS is_reset
      FROM events
      WHERE id IS NOT NULL AND ts IS NOT NULL)
GROUP BY id
HAVING fast_events + reset_events > 0
