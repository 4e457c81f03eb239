-- uses: message_words
SELECT window_start_ms, row_number() OVER (PARTITION BY window_start_ms ORDER BY word_count DESC, encode(word))::INT AS word_rank,
       word, word_count
FROM (
    SELECT record_ms - (record_ms % 600000 + 600000) % 600000 AS window_start_ms, word, count(*) AS word_count
    FROM message_words
    WHERE word <> ''
    GROUP BY ALL
)
WHERE window_start_ms + 600000 <= (SELECT max(record_ms) - 5000 FROM message_texts)
QUALIFY word_rank <= 10
