-- uses: untimed_readings
SELECT msg_offset, msg_partition, device_id, temperature, humidity, record_ms FROM untimed_readings
