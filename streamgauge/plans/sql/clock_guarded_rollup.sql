-- uses: timed_readings
SELECT device_id, window_start_ms, @count_and_means
FROM (
    SELECT * FROM timed_readings
    WHERE payload_ms <= record_ms + 60000
    QUALIFY window_end_ms > max(payload_ms) OVER (ORDER BY arrival) AND window_end_ms <= max(payload_ms) OVER ()
)
GROUP BY device_id, window_start_ms
