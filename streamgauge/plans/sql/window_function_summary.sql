-- uses: timed_readings
SELECT device_id, window_start_ms, count(*) AS reading_count,
       arg_min(temperature, arrival) AS first_temperature, arg_max(temperature, arrival) AS last_temperature,
       list(temperature ORDER BY temperature)[(count(*) + 1) // 2] AS median_temperature, max(step) AS max_step
FROM (
    SELECT *, abs(temperature - lag(temperature) OVER (PARTITION BY device_id, window_start_ms ORDER BY arrival)) AS step
    FROM timed_readings
    WHERE window_end_ms <= final_clock_ms
)
GROUP BY device_id, window_start_ms
