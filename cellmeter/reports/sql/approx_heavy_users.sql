SELECT antenna_id, id, CAST(sum(sum(bytes)) OVER (PARTITION BY antenna_id) AS BIGINT) AS antenna_bytes,
       CAST(sum(bytes) AS BIGINT) AS user_bytes
FROM usage_archive
WHERE id IS NOT NULL AND antenna_id IS NOT NULL AND bytes > 0
GROUP BY antenna_id, id
QUALIFY 20 * user_bytes >= antenna_bytes
