WITH fields AS (
    SELECT received_at, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(field.type)
                WHEN regexp_full_match(CAST(field.value AS VARCHAR), '-?\d+') THEN 'integer'
                ELSE 'decimal' END AS json_kind
    FROM message_bodies, json_each(body) AS field
    QUALIFY row_number() OVER (PARTITION BY partition_id, msg_offset, field.key ORDER BY field.id DESC) = 1
)
SELECT CAST(received_at AS DATE) AS received_date, field_name, json_kind, count(*) AS message_count,
       min(received_at) AS first_seen, field_name IN ('timestamp', 'id', 'antenna_id', 'bytes', 'app') AS in_schema
FROM fields
GROUP BY ALL
