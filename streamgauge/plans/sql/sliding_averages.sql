-- uses: timed_readings
SELECT device_id, start_ms AS window_start_ms, @count_and_means
FROM (SELECT *, window_start_ms - 10000 * unnest(range(6)) AS start_ms FROM timed_readings)
WHERE start_ms + 60000 <= final_clock_ms
GROUP BY device_id, start_ms
