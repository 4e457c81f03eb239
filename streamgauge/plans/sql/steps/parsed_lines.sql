SELECT file_path, line_no, split_part(file_path, '/', 1) AS bucket,
       CASE WHEN device_id IS NULL THEN 'malformed'
            WHEN len(temperature_list) = reading_count AND len(humidity_list) = reading_count THEN 'ok'
            ELSE 'inconsistent' END AS status,
       device_id, reading_count, temperature_list, humidity_list
FROM (
    SELECT *,
           regexp_extract(line_text, replace('^SensorAggregatedResult\((-?\d+),(-?\d+),List\((D(?:, D)*)\),List\((D(?:, D)*)\)\)$',
                                             'D', '(?:-?\d+\.\d+(?:E-?\d+)?|NaN|-?Infinity)'), ['id', 'n', 't', 'h']) AS parts,
           try_cast(parts['id'] AS BIGINT) IS NOT NULL AND try_cast(parts['n'] AS BIGINT) IS NOT NULL AS is_well_formed,
           if(is_well_formed, parts['id'], NULL)::BIGINT AS device_id,
           if(is_well_formed, parts['n'], NULL)::BIGINT AS reading_count,
           string_split(if(is_well_formed, parts['t'], NULL), ', ')::DOUBLE[] AS temperature_list,
           string_split(if(is_well_formed, parts['h'], NULL), ', ')::DOUBLE[] AS humidity_list
    FROM legacy_file_lines
)
