SELECT *,
       if(is_well_formed, id, NULL)::BIGINT AS device_id,
       if(is_well_formed, n, NULL)::BIGINT AS reading_count,
       CASE WHEN NOT is_well_formed THEN 'malformed'
            WHEN len(temperatures) = reading_count AND len(humidities) = reading_count THEN 'ok'
            ELSE 'inconsistent' END AS status
FROM (
    SELECT msg_offset, msg_partition, try(decode(msg_value)) AS text,
           '(?:-?\d+\.\d+(?:E-?\d+)?|NaN|-?Infinity)' AS number,
           regexp_extract_all(text, '"(?:deviceId|count)" : -?\d+|"avg(?:Temperatures|Humidity)" : ' || number
               || '|"(?:temperature|humidity)List" : List\(' || number || '(?:, ' || number || ')*\)') AS entries,
           regexp_extract(text, '"deviceId" : ([^,}]*)', 1) AS id,
           regexp_extract(text, '"count" : ([^,}]*)', 1) AS n,
           string_split(regexp_extract(text, '"temperatureList" : List\(([^)]*)', 1), ', ') AS temperatures,
           string_split(regexp_extract(text, '"humidityList" : List\(([^)]*)', 1), ', ') AS humidities,
           regexp_extract(text, '"avgTemperatures" : ([^,}]*)', 1) AS stated_temperature,
           regexp_extract(text, '"avgHumidity" : ([^,}]*)', 1) AS stated_humidity,
           coalesce(text = '{' || array_to_string(entries, ', ') || '}' AND len(entries) = 6
                    AND list_unique(list_transform(entries, lambda entry: split_part(entry, ' ', 1))) = 6
                    AND try_cast(id AS BIGINT) IS NOT NULL AND try_cast(n AS BIGINT) IS NOT NULL, false) AS is_well_formed
    FROM legacy_messages
)
