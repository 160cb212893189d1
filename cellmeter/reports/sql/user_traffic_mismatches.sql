SELECT id, if(id IS NULL, 'no_id', 'unknown_user') AS status, count(*) AS row_count,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM usage_archive ANTI JOIN quotas USING (id)
GROUP BY id
UNION ALL
SELECT id, 'no_traffic', 0, NULL FROM quotas ANTI JOIN usage_archive USING (id)
