SELECT quota, count(id) AS breach_hours, count(DISTINCT id) AS breaching_users,
       CAST(coalesce(sum(usage - quota), 0) AS BIGINT) AS excess_bytes,
       count(id) / (SELECT nullif(count(*), 0) FROM user_hours) AS breach_share
FROM (SELECT DISTINCT quota FROM user_metadata WHERE quota > 0) LEFT JOIN user_hours ON usage > quota
GROUP BY quota
