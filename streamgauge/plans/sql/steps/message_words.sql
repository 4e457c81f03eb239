-- uses: message_texts
SELECT msg_offset, msg_partition, record_ms, (generate_subscripts(words, 1) - 1)::INT AS word_position, unnest(words) AS word
FROM message_texts
