-- uses: timed_readings
SELECT msg_offset, msg_partition, device_id, payload_ms, window_end_ms, clock_ms FROM timed_readings WHERE is_late
