-- uses: archive
SELECT minute_start_ms, count(*) AS device_count, sum(reading_count)::BIGINT AS reading_count,
       avg(avg_temperature) AS avg_temperature, avg(avg_humidity) AS avg_humidity, max(peak) AS max_temperature,
       first(device_id ORDER BY peak DESC, device_id) AS hottest_device_id
FROM (SELECT minute_start_ms, device_id, @count_and_means, max(temperature) AS peak FROM archive WHERE is_finite GROUP BY ALL)
GROUP BY minute_start_ms
