-- uses: decoded_messages
SELECT *, payload_ms - (payload_ms % 10000 + 10000) % 10000 AS window_start_ms, window_start_ms + 10000 AS window_end_ms,
       max(payload_ms) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms,
       max(payload_ms) OVER () AS final_clock_ms,
       coalesce(window_end_ms <= clock_ms, false) AS is_late
FROM decoded_messages
WHERE timed_reason IS NULL
