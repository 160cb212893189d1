SELECT hour_start AS "timestamp", key AS id, CAST(sum(bytes) AS BIGINT) AS value,
       dimension || '_bytes_total' AS type
FROM (SELECT hour_start, dimension, key, bytes FROM archive_keys WHERE hour_start IS NOT NULL
      UNION ALL
      SELECT date_trunc('hour', ts), dimension, key, bytes FROM event_keys)
GROUP BY hour_start, dimension, key
