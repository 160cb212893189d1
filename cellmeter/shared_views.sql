-- Views that the job definitions share. Times are UTC, without a zone.
WITH
events AS (
    SELECT make_timestamp(epoch_us("timestamp")) AS ts, id, antenna_id, bytes, app,
           make_timestamp(epoch_us(received_at)) AS received_at
    FROM usage_events
),
updates AS (
    SELECT DISTINCT update_id, make_timestamp(epoch_us(changed_at)) AS changed_at, is_deleted, id, name, email, quota
    FROM user_updates
    WHERE id IS NOT NULL
),
archive AS (
    SELECT *, CASE WHEN year BETWEEN 1 AND 9999 AND hour BETWEEN 0 AND 23
                   THEN TRY(make_timestamp(year, month, day, hour, 0, 0)) END AS hour_start
    FROM usage_archive
),
message_bodies AS (
    SELECT partition_id, msg_offset, make_timestamp(epoch_us(received_at)) AS received_at,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS body
    FROM (SELECT *, TRY(decode(value)) AS text FROM device_messages)
),
messages AS (
    SELECT partition_id, msg_offset, received_at, body IS NULL AS malformed,
           CASE WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN TRY(make_timestamp(CAST(time_text AS BIGINT) * 1000000))
                WHEN regexp_matches(time_text, '^\d{4}-\d\d-\d\d[T ].*(Z|[+-]\d\d:?\d\d)$')
                THEN make_timestamp(epoch_us(TRY_CAST(time_text AS TIMESTAMPTZ)))
                WHEN regexp_matches(time_text, '^\d{4}-\d\d-\d\d') THEN TRY_CAST(time_text AS TIMESTAMP)
           END AS ts,
           body ->> '$.id' AS id,
           body ->> '$.antenna_id' AS antenna_id,
           CASE WHEN json_type(body, '$.bytes') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(body ->> '$.bytes' AS BIGINT) END AS bytes,
           body ->> '$.app' AS app
    FROM (SELECT *, body ->> '$.timestamp' AS time_text FROM message_bodies)
),
dimensions(dimension) AS (VALUES ('user'), ('antenna'), ('app')),
archive_keys AS (
    SELECT *, CASE dimension WHEN 'user' THEN id WHEN 'antenna' THEN antenna_id ELSE app END AS key
    FROM archive, dimensions
),
event_keys AS (
    SELECT *, CASE dimension WHEN 'user' THEN id WHEN 'antenna' THEN antenna_id ELSE app END AS key,
           time_bucket(INTERVAL 5 MINUTE, ts) AS window_start
    FROM events, dimensions
    WHERE ts IS NOT NULL
),
message_keys AS (
    SELECT *, CASE dimension WHEN 'user' THEN id WHEN 'antenna' THEN antenna_id ELSE app END AS key,
           time_bucket(INTERVAL 5 MINUTE, ts) AS window_start
    FROM messages, dimensions
    WHERE ts IS NOT NULL
),
-- The greatest event time that was received on earlier dates, and in earlier minutes.
seen_before_date AS (
    SELECT CAST(received_at AS DATE) AS received_date,
           max(max(ts)) OVER (ORDER BY received_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM events
    GROUP BY received_date
),
seen_before_minute AS (
    SELECT date_trunc('minute', received_at) AS received_minute,
           max(max(ts)) OVER (ORDER BY received_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM events
    GROUP BY received_minute
),
quotas AS (
    SELECT id, min(quota) AS quota FROM user_metadata WHERE id IS NOT NULL GROUP BY id
),
user_hours AS (
    SELECT id, hour_start, CAST(sum(bytes) AS BIGINT) AS usage
    FROM archive
    WHERE id IS NOT NULL AND bytes IS NOT NULL AND hour_start IS NOT NULL
    GROUP BY ALL
),
charged_events AS (
    SELECT *, date_trunc('hour', ts) AS hour_start
    FROM events
    WHERE id IS NOT NULL AND ts IS NOT NULL AND bytes IS NOT NULL
),
located_events AS (
    SELECT * FROM events WHERE id IS NOT NULL AND antenna_id IS NOT NULL AND ts IS NOT NULL
),
handovers AS (
    SELECT id, antenna_id AS from_antenna, lead(antenna_id) OVER path AS to_antenna,
           coalesce(lead(antenna_id, 2) OVER path = antenna_id
                    AND lead(ts, 2) OVER path <= lead(ts) OVER path + INTERVAL 10 MINUTE, false) AS bounced
    FROM located_events
    WINDOW path AS (PARTITION BY id ORDER BY ts, antenna_id)
    QUALIFY to_antenna <> from_antenna AND lead(ts) OVER path <= ts + INTERVAL 10 MINUTE
),
placed_sites AS (
    SELECT * FROM antenna_sites WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
site_distances AS (
    SELECT a.antenna_id AS here, b.antenna_id AS there,
           2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ^ 2 + cos(radians(a.latitude))
               * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS km
    FROM placed_sites a JOIN placed_sites b ON a.antenna_id <> b.antenna_id
),
antenna_links AS (
    SELECT here, there
    FROM (SELECT from_antenna AS here, to_antenna AS there FROM handovers
          UNION ALL
          SELECT to_antenna, from_antenna FROM handovers)
    GROUP BY ALL
    HAVING count(*) >= 3
)
