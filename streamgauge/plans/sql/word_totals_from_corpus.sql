-- uses: document_words, message_words
SELECT word, count(*) AS total_count
FROM (SELECT word FROM document_words UNION ALL SELECT word FROM message_words)
GROUP BY word
