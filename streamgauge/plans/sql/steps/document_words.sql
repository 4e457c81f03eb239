SELECT doc_id, (generate_subscripts(words, 1) - 1)::INT AS word_position, unnest(words) AS word
FROM (SELECT doc_id, @words_of_text AS words FROM documents)
