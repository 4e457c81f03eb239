-- uses: archive
SELECT device_id, window_start_ms,
       '{"deviceId" : ' || device_id || ', "count" : ' || reading_count
           || ', "temperatureList" : List(' || array_to_string(list_transform(temperature_list, @printed_double), ', ')
           || '), "avgTemperatures" : ' || list_transform([avg_temperature], @printed_double)[1]
           || ', "humidityList" : List(' || array_to_string(list_transform(humidity_list, @printed_double), ', ')
           || '), "avgHumidity" : ' || list_transform([avg_humidity], @printed_double)[1] || '}' AS message,
       @rollup_line AS line
FROM (SELECT device_id, window_start_ms, @count_and_lists, @list_averages FROM archive GROUP BY device_id, window_start_ms)
