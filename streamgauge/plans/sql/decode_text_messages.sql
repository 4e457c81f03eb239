-- uses: message_texts
SELECT msg_offset, msg_partition, text AS message_text,
       if(msg_value IS NULL, NULL, try(decode(msg_value)) IS NOT NULL) AS is_valid_utf8, words
FROM message_texts
