WITH loads AS (
    SELECT antenna_id, hour_start, CAST(sum(bytes) AS BIGINT) AS load_bytes
    FROM archive WHERE bytes > 0 AND hour_start IS NOT NULL GROUP BY ALL
),
overloads AS (
    SELECT loads.*, load_bytes - capacity_bytes AS excess_bytes
    FROM loads JOIN antenna_sites USING (antenna_id) WHERE capacity_bytes > 0 AND load_bytes > capacity_bytes
),
choices AS (
    SELECT o.*, there, km, capacity_bytes - coalesce(theirs.load_bytes, 0) >= excess_bytes AS has_room
    FROM overloads o
    LEFT JOIN (SELECT here, there, km, capacity_bytes FROM site_distances JOIN antenna_sites ON antenna_id = there
               WHERE km <= 3 AND capacity_bytes > 0) ON here = o.antenna_id
    LEFT JOIN loads theirs ON theirs.antenna_id = there AND theirs.hour_start = o.hour_start
)
SELECT antenna_id, hour_start, load_bytes, excess_bytes, count(there) AS neighbour_count,
       first(there ORDER BY km, there) FILTER (has_room) AS relief_antenna, min(km) FILTER (has_room) AS relief_km
FROM choices
GROUP BY ALL
