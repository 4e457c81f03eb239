-- uses: untimed_readings
SELECT device_id, window_start_ms, @count_and_means
FROM untimed_readings
WHERE window_end_ms <= final_clock_ms
GROUP BY device_id, window_start_ms
