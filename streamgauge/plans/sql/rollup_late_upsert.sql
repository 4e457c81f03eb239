-- uses: timed_readings, first_half
SELECT device_id, window_start_ms, @count_and_lists, @list_averages,
       count(DISTINCT msg_offset <= (SELECT max(msg_offset) FROM first_half)) = 2 AS was_revised
FROM timed_readings
GROUP BY device_id, window_start_ms
