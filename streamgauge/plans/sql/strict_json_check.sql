SELECT msg_partition, count(*) AS message_count,
       count(*) FILTER (bad_key) AS bad_keys, count(*) FILTER (bad_value) AS bad_values,
       count(*) FILTER (bad_key OR bad_value) AS bad_messages,
       min(msg_offset) FILTER (bad_key OR bad_value) AS first_bad_offset
FROM (
    SELECT *, list_transform([msg_key, msg_value], @is_strict_json) AS is_json,
           msg_key IS NOT NULL AND NOT is_json[1] AS bad_key, msg_value IS NOT NULL AND NOT is_json[2] AS bad_value
    FROM sensor_messages
)
GROUP BY msg_partition
