-- uses: timed_readings
SELECT device_id, payload_ms, temperature, humidity,
       max(record_ms) OVER (PARTITION BY device_id) AS last_record_ms, count(*) OVER (PARTITION BY device_id) AS reading_count
FROM timed_readings
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY payload_ms DESC, arrival DESC) = 1
