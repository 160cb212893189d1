WITH ranked AS (
    SELECT amount, (100 * row_number() OVER (ORDER BY amount DESC) + count(*) OVER () - 1) // count(*) OVER () AS place
    FROM (SELECT CAST(coalesce(sum(bytes), 0) AS BIGINT) AS amount FROM usage_archive WHERE id IS NOT NULL GROUP BY id)
)
SELECT CAST(place AS INT) AS top_percentile, count(*) AS user_count, CAST(sum(amount) AS BIGINT) AS total_bytes,
       min(amount) AS min_user_bytes, max(amount) AS max_user_bytes,
       CASE WHEN sum(sum(amount)) OVER () > 0
            THEN sum(sum(amount)) OVER (ORDER BY place) / sum(sum(amount)) OVER () END AS cumulative_share
FROM ranked
GROUP BY place
