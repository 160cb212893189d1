SELECT email, usage, quota, TIMESTAMP '2024-03-11 19:00:00' AS "timestamp"
FROM (SELECT id, CAST(sum(bytes) AS BIGINT) AS usage
      FROM messages
      WHERE date_trunc('hour', ts) = TIMESTAMP '2024-03-11 19:00:00'
      GROUP BY id)
JOIN user_metadata USING (id)
WHERE usage > quota
