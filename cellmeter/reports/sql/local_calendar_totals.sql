SELECT CAST(year(wall_clock) AS INT) AS year, CAST(month(wall_clock) AS INT) AS month,
       CAST(day(wall_clock) AS INT) AS day, CAST(hour(wall_clock) AS INT) AS hour, app,
       count(*) AS event_count, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM (SELECT *, timezone('America/New_York', timezone('UTC', ts)) AS wall_clock FROM events)
GROUP BY ALL
