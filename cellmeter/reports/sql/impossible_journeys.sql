WITH sightings AS (
    SELECT id, make_timestamp(epoch_us("timestamp")) AS left_at, antenna_id AS from_antenna
    FROM (FROM usage_events UNION ALL FROM relay_events) SEMI JOIN placed_sites USING (antenna_id)
    WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT id, left_at, from_antenna, arrived_at, to_antenna, km AS distance_km
FROM (SELECT *, lead(left_at) OVER path AS arrived_at, lead(from_antenna) OVER path AS to_antenna
      FROM sightings WINDOW path AS (PARTITION BY id ORDER BY left_at, from_antenna))
JOIN site_distances ON here = from_antenna AND there = to_antenna
WHERE km > 50 AND km > 900 * ((epoch_us(arrived_at) - epoch_us(left_at)) / 3.6e9)
