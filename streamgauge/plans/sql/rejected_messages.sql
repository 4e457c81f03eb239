-- uses: decoded_messages
SELECT msg_offset, msg_partition, 'untimed' AS decoder, untimed_reason AS reason, msg_value AS raw_value
FROM decoded_messages WHERE untimed_reason IS NOT NULL
UNION ALL
SELECT msg_offset, msg_partition, 'timed', timed_reason, msg_value
FROM decoded_messages WHERE timed_reason IS NOT NULL
