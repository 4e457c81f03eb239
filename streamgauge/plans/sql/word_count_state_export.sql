-- uses: message_words
SELECT word, count(*) AS total_count FROM message_words GROUP BY word
