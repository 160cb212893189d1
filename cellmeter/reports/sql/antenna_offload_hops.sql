WITH RECURSIVE antennas AS (
    SELECT antenna_id, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes FROM located_events GROUP BY antenna_id
),
routes(antenna_id, hops, spare) AS (
    SELECT antenna_id, 0, antenna_id FROM antennas WHERE total_bytes < (SELECT avg(total_bytes) / 2 FROM antennas)
    UNION
    SELECT there, hops + 1, min(spare)
    FROM routes JOIN antenna_links ON here = antenna_id
    WHERE hops < (SELECT count(*) FROM antennas)
    GROUP BY there, hops
)
SELECT antenna_id, total_bytes, min(hops) AS hops, first(spare ORDER BY hops, spare) AS nearest_spare
FROM antennas LEFT JOIN routes USING (antenna_id)
GROUP BY antenna_id, total_bytes
