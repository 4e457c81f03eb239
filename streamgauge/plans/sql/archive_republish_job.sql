SELECT row_number() OVER (ORDER BY reading_id) - 1 AS msg_offset, epoch_ms(record_time) AS record_ms,
       '{' || coalesce('"timestamp":' || epoch_ms(reading_time) || ',', '') || '"deviceId":' || device_id
           || ',"temperature":' || printed[1] || ',"humidity":' || printed[2] || '}' AS message
FROM (
    SELECT DISTINCT *, list_transform([temperature, humidity], @printed_double) AS printed
    FROM sensor_readings
    WHERE isfinite(temperature) AND isfinite(humidity)
)
