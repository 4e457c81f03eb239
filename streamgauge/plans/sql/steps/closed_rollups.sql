-- uses: timed_readings
SELECT device_id, window_start_ms, @count_and_lists, @list_averages
FROM timed_readings
WHERE window_end_ms <= final_clock_ms
GROUP BY device_id, window_start_ms
