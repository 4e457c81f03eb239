SELECT *, @words_of_text AS words
FROM (
    SELECT msg_offset, msg_partition, msg_value, epoch_ms(record_time) AS record_ms,
           coalesce(try(decode(msg_value)), array_to_string(list_transform(
               -- The longest start of a UTF-8 sequence, or else a single byte.
               regexp_extract_all(hex(msg_value),
                   '(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
                   || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|..'),
               lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))), '')) AS text
    FROM text_messages
)
