-- uses: message_fields
SELECT field_name,
       CASE WHEN token IS NULL THEN 'absent'
            WHEN json_type(token) = 'VARCHAR' THEN if(number IS NULL, 'other_string', 'numeric_string')
            WHEN number IS NOT NULL THEN 'number'
            ELSE lower(json_type(token)) END AS json_kind,
       count(*) AS message_count, count(*) / (SELECT count(payload) FROM message_fields) AS share
FROM (
    SELECT unnest(['deviceId', 'temperature', 'humidity', 'timestamp']) AS field_name, unnest(tokens) AS token, unnest(numbers) AS number
    FROM message_fields
    WHERE payload IS NOT NULL
)
GROUP BY field_name, json_kind
