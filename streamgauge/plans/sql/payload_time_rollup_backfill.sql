-- uses: timed_readings
SELECT device_id, window_start_ms, window_end_ms, @count_and_lists, @list_averages
FROM timed_readings
GROUP BY device_id, window_start_ms, window_end_ms
