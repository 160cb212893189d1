WITH fates AS (
    SELECT ts, antenna_id, coalesce(bytes, 0) AS bytes,
           time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 6 MINUTE AS closes,
           CASE WHEN closes <= seen THEN 'dropped'
                WHEN closes <= (SELECT max(ts) FROM events) THEN 'served'
                ELSE 'pending' END AS fate
    FROM events JOIN seen_before_minute ON received_minute = date_trunc('minute', received_at)
    WHERE ts IS NOT NULL
)
SELECT date_trunc('hour', ts) AS hour_start, antenna_id, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       CAST(sum(if(fate = 'served', bytes, 0)) AS BIGINT) AS served_bytes,
       CAST(sum(if(fate = 'dropped', bytes, 0)) AS BIGINT) AS dropped_bytes,
       CAST(sum(if(fate = 'pending', bytes, 0)) AS BIGINT) AS pending_bytes,
       count(*) FILTER (fate = 'dropped') AS dropped_events
FROM fates
GROUP BY ALL
