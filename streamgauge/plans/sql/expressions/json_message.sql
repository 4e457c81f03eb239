'{"deviceId":' || device_id || ',"count":' || reading_count
    || ',"temperatureList":[' || array_to_string(list_transform(temperature_list, @printed_double), ',')
    || '],"avgTemperatures":' || list_transform([avg_temperature], @printed_double)[1]
    || ',"humidityList":[' || array_to_string(list_transform(humidity_list, @printed_double), ',')
    || '],"avgHumidity":' || list_transform([avg_humidity], @printed_double)[1] || '}'
