-- uses: message_fields, decoded_messages
SELECT msg_offset, msg_partition, if(is_whole, 'recovered', 'quarantined') AS outcome,
       if(is_whole, longs[1], NULL) AS device_id,
       if(is_whole, coerced[2]::DOUBLE, NULL) AS temperature,
       if(is_whole, coerced[3]::DOUBLE, NULL) AS humidity,
       if(is_whole, list_filter([time, time // 1000, time // 1000000],
                                lambda ms: ms BETWEEN -62135596800000 AND 253402300799999)[1], NULL) AS payload_ms
FROM (
    SELECT *, found[1] IS NOT NULL AND found[2] IS NOT NULL AND found[3] IS NOT NULL AS is_whole,
           list_transform(found, lambda token: coalesce(nullif(regexp_extract(
               if(token LIKE '"%', token::JSON ->> '$', token),
               '^[ \t\r\n]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[ \t\r\n]*$', 1), ''),
               if(token = 'true', '1', '0'))) AS coerced,
           list_transform(coerced, lambda n: coalesce(
               if(n ILIKE '%e%', try_cast(trunc(n::DOUBLE) AS BIGINT), try_cast(split_part(n, '.', 1) AS BIGINT)), 0)) AS longs,
           if(found[4] IS NULL, record_ms, longs[4]) AS time
    FROM (
        SELECT msg_offset, msg_partition, record_ms,
               list_transform(list_reverse(field_names), lambda name:
                   translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS folded,
               list_transform(['deviceid', 'temperature', 'humidity', 'timestamp'], lambda name, i:
                   coalesce(tokens[i], list_reverse(field_values)[list_position(folded, name)])) AS found
        FROM message_fields
        SEMI JOIN (SELECT * FROM decoded_messages WHERE timed_reason IS NOT NULL) USING (msg_offset, msg_partition)
    )
)
