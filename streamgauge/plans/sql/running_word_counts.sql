-- uses: document_words
SELECT *, row_number() OVER (PARTITION BY word ORDER BY doc_id, word_position) AS running_count FROM document_words
