-- uses: parsed_lines, parsed_legacy_messages
SELECT origin, device_id, count(*) FILTER (place = 1) AS rollup_count, count(*) AS reading_count,
       avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature, avg(humidity) FILTER (isfinite(humidity)) AS avg_humidity
FROM (
    SELECT 'file' AS origin, device_id, generate_subscripts(temperature_list, 1) AS place,
           unnest(temperature_list) AS temperature, unnest(humidity_list) AS humidity
    FROM parsed_lines WHERE status = 'ok'
    UNION ALL
    SELECT 'topic', device_id, generate_subscripts(temperatures, 1), unnest(temperatures)::DOUBLE, unnest(humidities)::DOUBLE
    FROM parsed_legacy_messages WHERE status = 'ok'
)
GROUP BY origin, device_id
