WITH closed AS (
    SELECT run_at, id
    FROM updates JOIN (VALUES (DATE '2024-03-06'), (DATE '2024-03-13')) runs(run_at) ON changed_at < run_at
    QUALIFY row_number() OVER (PARTITION BY run_at, id ORDER BY changed_at DESC, update_id DESC) = 1 AND is_deleted
),
traffic AS (
    SELECT id, antenna_id, app, bytes, hour_start, true AS in_first_run FROM archive
    UNION ALL
    SELECT id, antenna_id, app, bytes, if(year(ts) BETWEEN 1 AND 9999, date_trunc('hour', ts), NULL),
           received_at < '2024-03-06'
    FROM events WHERE received_at < '2024-03-13'
)
SELECT if(hour_start < '2024-03-06', 'daily', 'detail') AS tier, CAST(hour_start AS DATE) AS usage_date,
       antenna_id, app, count(*) AS row_count, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM traffic
ANTI JOIN closed ON closed.id = traffic.id
    AND if(run_at = '2024-03-06', in_first_run, NOT coalesce(in_first_run AND hour_start < '2024-02-28', false))
GROUP BY ALL
