SELECT bucket, line_position, line_text,
       printf('lines-%015d.txt', min(line_position) OVER (PARTITION BY bucket, bytes_before // (128 * 1024 * 1024))) AS file_name
FROM (
    SELECT bucket, line_text, row_number() OVER in_order AS line_position,
           sum(strlen(line_text) + 1) OVER in_order - (strlen(line_text) + 1) AS bytes_before
    FROM (SELECT *, split_part(file_path, '/', 1) AS bucket FROM legacy_file_lines)
    WHERE regexp_full_match(bucket, '\d{4}-\d{2}-\d{2}--\d{2}') AND NOT regexp_matches(line_text, '[\r\n]')
    WINDOW in_order AS (PARTITION BY bucket ORDER BY file_path, line_no)
)
