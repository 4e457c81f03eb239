-- uses: parsed_legacy_messages
SELECT msg_offset, msg_partition, status, device_id, reading_count,
       CASE WHEN status = 'ok' THEN regexp_replace(
           '{"deviceId":' || id || ',"count":' || n
               || ',"temperatureList":[' || array_to_string(temperatures, ',') || '],"avgTemperatures":' || stated_temperature
               || ',"humidityList":[' || array_to_string(humidities, ',') || '],"avgHumidity":' || stated_humidity || '}',
           'NaN|-?Infinity', 'null', 'g') END AS message
FROM parsed_legacy_messages
