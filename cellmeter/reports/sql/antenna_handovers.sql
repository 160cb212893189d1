SELECT from_antenna, to_antenna, count(*) AS handover_count, count(DISTINCT id) AS user_count,
       count(*) FILTER (bounced) AS bounce_count
FROM handovers
GROUP BY ALL
