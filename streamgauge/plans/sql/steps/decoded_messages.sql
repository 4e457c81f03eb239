-- uses: message_fields
SELECT msg_offset, msg_partition, msg_value, record_ms, arrival,
       longs[1] AS device_id, doubles[2] AS temperature, doubles[3] AS humidity,
       if(tokens[4] IS NULL, NULL, longs[4]) AS payload_ms,
       numbers[2] IS NOT NULL AS genuine_temperature, numbers[3] IS NOT NULL AS genuine_humidity,
       CASE WHEN msg_value IS NOT NULL AND NOT is_json THEN 'malformed_json'
            WHEN tokens[1] IS NULL OR tokens[2] IS NULL OR tokens[3] IS NULL THEN 'missing_field' END AS untimed_reason,
       CASE WHEN untimed_reason IS NOT NULL THEN untimed_reason
            WHEN payload_ms IS NULL THEN 'missing_field'
            WHEN payload_ms NOT BETWEEN -62135596800000 AND 253402300799999 THEN 'timestamp_out_of_range' END AS timed_reason
FROM (
    SELECT *,
           list_transform([1, 2, 3, 4], lambda i: coalesce(numbers[i], if(tokens[i] = 'true', '1', '0'))) AS coerced,
           list_transform(coerced, lambda n: n::DOUBLE) AS doubles,
           list_transform(coerced, lambda n: coalesce(
               if(n ILIKE '%e%', try_cast(trunc(n::DOUBLE) AS BIGINT), try_cast(split_part(n, '.', 1) AS BIGINT)), 0)) AS longs
    FROM message_fields
)
