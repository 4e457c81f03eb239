-- uses: message_fields
SELECT field_name, field_name IN ('deviceId', 'temperature', 'humidity', 'timestamp') AS is_read,
       count(*) AS message_count, min(record_ms) AS first_record_ms, max(record_ms) AS last_record_ms
FROM (SELECT record_ms, unnest(list_distinct(field_names)) AS field_name FROM message_fields)
GROUP BY field_name
