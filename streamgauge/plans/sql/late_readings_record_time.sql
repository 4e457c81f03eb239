-- uses: untimed_readings
SELECT msg_offset, msg_partition, device_id, record_ms, window_end_ms, clock_ms FROM untimed_readings WHERE is_late
