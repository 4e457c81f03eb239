SELECT *,
       list_transform(['deviceId', 'temperature', 'humidity', 'timestamp'],
                      lambda name: list_reverse(field_values)[list_position(list_reverse(field_names), name)]) AS tokens,
       list_transform(tokens, lambda token: nullif(regexp_extract(
           if(token LIKE '"%', token::JSON ->> '$', token),
           '^[ \t\r\n]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[ \t\r\n]*$', 1), '')) AS numbers
FROM (
    SELECT *, json_keys(payload) AS field_names, json_extract(payload, '$.*')::VARCHAR[] AS field_values
    FROM (
        SELECT msg_offset, msg_partition, msg_value, epoch_ms(record_time) AS record_ms,
               row_number() OVER (ORDER BY msg_offset, msg_partition) AS arrival,
               list_transform([msg_value], @is_strict_json)[1] AS is_json,
               CASE WHEN is_json THEN if(json_type(decode(msg_value)) = 'OBJECT', decode(msg_value), NULL) END AS payload
        FROM sensor_messages
    )
)
