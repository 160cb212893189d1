SELECT CAST(date_trunc('month', ts) AS DATE) AS month_start, id,
       CAST(sum(settled) AS BIGINT) AS settled_bytes, CAST(sum(recent) AS BIGINT) AS recent_bytes,
       CAST(sum(settled + recent) AS BIGINT) AS total_bytes
FROM (SELECT hour_start AS ts, id, coalesce(bytes, 0) AS settled, 0 AS recent
      FROM archive WHERE hour_start < TIMESTAMP '2024-03-04'
      UNION ALL
      SELECT ts, id, 0, coalesce(bytes, 0) FROM events WHERE ts >= TIMESTAMP '2024-03-04')
WHERE id IS NOT NULL
GROUP BY ALL
