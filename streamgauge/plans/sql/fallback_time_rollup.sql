-- uses: decoded_messages
SELECT device_id, time_ms - (time_ms % 10000 + 10000) % 10000 AS window_start_ms, count(*) AS reading_count,
       count(*) FILTER (payload_ms IS NULL) AS fallback_count, avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity
FROM (SELECT *, coalesce(payload_ms, record_ms) AS time_ms FROM decoded_messages)
WHERE untimed_reason IS NULL AND timed_reason IS DISTINCT FROM 'timestamp_out_of_range'
GROUP BY ALL
