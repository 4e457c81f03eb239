-- uses: timed_readings
SELECT device_id, window_start_ms, @count_and_means
FROM (SELECT DISTINCT device_id, window_start_ms, payload_ms, temperature, humidity FROM timed_readings WHERE window_end_ms <= final_clock_ms)
GROUP BY device_id, window_start_ms
