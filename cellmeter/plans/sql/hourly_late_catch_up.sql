SELECT email, usage, quota, hour_start AS "timestamp"
FROM (SELECT id, hour_start, CAST(sum(bytes) AS BIGINT) AS usage FROM charged_events GROUP BY ALL)
JOIN user_metadata USING (id)
WHERE usage > quota
