-- uses: timed_readings
SELECT device_id, payload_ms - (payload_ms % 60000 + 60000) % 60000 AS minute_start_ms, @count_and_means,
       count(*) FILTER (genuine_temperature) AS genuine_temperatures, count(*) FILTER (genuine_humidity) AS genuine_humidities,
       avg(temperature) FILTER (genuine_temperature) AS genuine_avg_temperature,
       avg(humidity) FILTER (genuine_humidity) AS genuine_avg_humidity
FROM timed_readings
GROUP BY ALL
