SELECT id, antenna_id, bytes, app, year, month, day, hour FROM usage_archive
UNION ALL
SELECT id, antenna_id, bytes, app, CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month,
       CAST(day(ts) AS INT) AS day, CAST(hour(ts) AS INT) AS hour
FROM events
