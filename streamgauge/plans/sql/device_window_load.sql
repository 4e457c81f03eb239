-- uses: timed_readings
SELECT device_id, count(*) AS window_count, sum(readings)::BIGINT AS reading_count, max(readings) AS longest_list,
       first(window_start_ms ORDER BY readings DESC, window_start_ms) AS fullest_window_start_ms
FROM (SELECT device_id, window_start_ms, count(*) AS readings FROM timed_readings GROUP BY ALL)
GROUP BY device_id
