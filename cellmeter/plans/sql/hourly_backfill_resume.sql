SELECT email, usage, quota, hour_start AS "timestamp"
FROM user_hours JOIN user_metadata USING (id)
WHERE usage > quota
