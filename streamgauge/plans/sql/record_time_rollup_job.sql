-- uses: untimed_readings
SELECT device_id, reading_count, @rollup_line AS line
FROM (
    SELECT device_id, @count_and_lists
    FROM untimed_readings
    WHERE window_end_ms <= final_clock_ms
    GROUP BY device_id, window_start_ms
)
