-- uses: decoded_messages
SELECT *, record_ms - (record_ms % 20000 + 20000) % 20000 AS window_start_ms, window_start_ms + 20000 AS window_end_ms,
       max(record_ms) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS clock_ms,
       max(record_ms) OVER () - 5000 AS final_clock_ms,
       coalesce(window_end_ms <= clock_ms, false) AS is_late
FROM decoded_messages
QUALIFY untimed_reason IS NULL
