SELECT msg_offset, msg_partition, epoch_ms(record_time) AS record_ms
FROM sensor_messages
QUALIFY 2 * msg_offset::HUGEINT <= min(msg_offset) OVER ()::HUGEINT + max(msg_offset) OVER ()
