-- uses: timed_readings, untimed_readings
SELECT job, device_id, window_start_ms, @count_and_lists
FROM (SELECT 'payload_time' AS job, * FROM timed_readings UNION ALL SELECT 'record_time', * FROM untimed_readings)
WHERE window_end_ms > final_clock_ms
GROUP BY job, device_id, window_start_ms
