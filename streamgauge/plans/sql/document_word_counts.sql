-- uses: document_words
SELECT word, count(*) AS total_count, '(' || word || ',' || count(*) || ')' AS line FROM document_words GROUP BY word
