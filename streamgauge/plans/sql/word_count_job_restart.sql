-- uses: message_words
SELECT word,
       count(*) FILTER (2 * msg_offset::HUGEINT <= (SELECT min(msg_offset)::HUGEINT + max(msg_offset) FROM text_messages)) AS count_at_stop,
       count(*) AS final_count
FROM message_words
GROUP BY word
