-- uses: untimed_readings, first_half
SELECT device_id, reading_count, @rollup_line AS line
FROM (
    SELECT device_id, @count_and_lists
    FROM untimed_readings
    WHERE window_end_ms <= final_clock_ms
      AND (msg_offset <= (SELECT max(msg_offset) FROM first_half) OR window_end_ms > (SELECT max(record_ms) - 5000 FROM first_half))
    GROUP BY device_id, window_start_ms
)
