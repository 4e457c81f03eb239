-- uses: archive
SELECT device_id, window_start_ms, @json_message AS message
FROM (SELECT device_id, window_start_ms, @count_and_lists, @list_averages FROM archive WHERE is_finite GROUP BY device_id, window_start_ms)
