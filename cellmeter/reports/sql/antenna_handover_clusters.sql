WITH RECURSIVE joined(antenna_id, other) AS (
    SELECT DISTINCT antenna_id, antenna_id FROM located_events
    UNION
    SELECT antenna_id, there FROM joined JOIN antenna_links ON here = other
)
SELECT antenna_id, min(other) AS cluster_id, count(*) AS cluster_size FROM joined GROUP BY antenna_id
