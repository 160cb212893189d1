WITH hours AS (
    SELECT DISTINCT day_start + to_hours(hour_of_day) AS hour_start
    FROM (SELECT DISTINCT CAST(date_trunc('day', hour_start) AS TIMESTAMP) AS day_start FROM archive),
         range(24) AS clock(hour_of_day)
)
SELECT hours.hour_start, count(present) AS row_count,
       count(present) FILTER (id IS NULL) AS null_ids,
       count(present) FILTER (antenna_id IS NULL) AS null_antennas,
       count(present) FILTER (app IS NULL) AS null_apps,
       count(present) FILTER (bytes IS NULL) AS null_bytes,
       count(present) FILTER (bytes < 0) AS negative_bytes
FROM hours
LEFT JOIN (SELECT *, true AS present FROM archive) AS found ON hours.hour_start IS NOT DISTINCT FROM found.hour_start
GROUP BY hours.hour_start
