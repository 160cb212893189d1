SELECT antenna_id, CAST(received_at AS DATE) AS received_date, count(*) AS event_count,
       count(*) FILTER (is_slow) AS slow_events, CAST(coalesce(sum(bytes) FILTER (is_slow), 0) AS BIGINT) AS slow_bytes,
       count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS events_over_an_hour,
       count(*) FILTER (received_at > ts + INTERVAL 7 DAY) AS events_over_a_week,
       max(epoch_us(received_at) - epoch_us(ts)) FILTER (is_slow) // 1000000 AS longest_delay_seconds,
       slow_events / event_count AS slow_share
FROM (SELECT *, received_at > ts + INTERVAL 1 MINUTE AS is_slow FROM events)
WHERE antenna_id IS NOT NULL AND ts IS NOT NULL
GROUP BY antenna_id, received_date
