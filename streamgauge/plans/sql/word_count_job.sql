-- uses: message_words
SELECT msg_offset, msg_partition, word_position, word,
       row_number() OVER (PARTITION BY word ORDER BY msg_offset, msg_partition, word_position) AS running_count,
       '(' || word || ',' || running_count || ')' AS line
FROM message_words
