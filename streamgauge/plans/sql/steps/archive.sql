SELECT reading_id, reading_id AS arrival, device_id, temperature, humidity, epoch_ms(reading_time) AS time_ms,
       time_ms - (time_ms % 10000 + 10000) % 10000 AS window_start_ms,
       time_ms - (time_ms % 60000 + 60000) % 60000 AS minute_start_ms,
       isfinite(temperature) AND isfinite(humidity) AS is_finite
FROM sensor_readings
WHERE reading_time IS NOT NULL
