-- uses: timed_readings
SELECT device_id, window_start_ms, count(*) FILTER (NOT is_late) AS emitted_count,
       avg(temperature) FILTER (NOT is_late) AS emitted_avg_temperature,
       avg(humidity) FILTER (NOT is_late) AS emitted_avg_humidity,
       @count_and_means
FROM timed_readings
GROUP BY device_id, window_start_ms
HAVING bool_or(is_late)
