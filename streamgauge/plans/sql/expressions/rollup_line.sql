'SensorAggregatedResult(' || device_id || ',' || reading_count
    || ',List(' || array_to_string(list_transform(temperature_list, @printed_double), ', ')
    || '),List(' || array_to_string(list_transform(humidity_list, @printed_double), ', ') || '))'
