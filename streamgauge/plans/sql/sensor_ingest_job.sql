-- uses: decoded_messages
SELECT record_ms - (record_ms % 3600000 + 3600000) % 3600000 AS hour_start_ms, coalesce(timed_reason, 'stored') AS outcome,
       count(*) AS message_count, nullif(count(DISTINCT device_id) FILTER (timed_reason IS NULL), 0) AS device_count,
       avg(temperature) FILTER (timed_reason IS NULL) AS avg_temperature, avg(humidity) FILTER (timed_reason IS NULL) AS avg_humidity
FROM decoded_messages
GROUP BY hour_start_ms, outcome
