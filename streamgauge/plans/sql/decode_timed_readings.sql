-- uses: timed_readings
SELECT msg_offset, msg_partition, device_id, temperature, humidity, payload_ms FROM timed_readings
