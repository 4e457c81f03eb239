SELECT source_table, msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets, count(*) - count(msg_value) AS null_values,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes, max(disorder) AS max_disorder_ms
FROM (
    SELECT *, max(epoch_ms(record_time)) OVER (PARTITION BY source_table, msg_partition ORDER BY msg_offset)
              - epoch_ms(record_time) AS disorder
    FROM (
        SELECT 'sensor_messages' AS source_table, * FROM sensor_messages
        UNION ALL SELECT 'text_messages', * FROM text_messages
        UNION ALL SELECT 'legacy_messages', * FROM legacy_messages
    )
)
GROUP BY source_table, msg_partition
