-- uses: timed_readings
SELECT device_id, min(payload_ms) AS first_ms, max(payload_ms) AS last_ms, @count_and_means
FROM (
    SELECT *, count(*) FILTER (gap > 30000) OVER (PARTITION BY device_id ORDER BY payload_ms) AS session
    FROM (SELECT *, payload_ms - lag(payload_ms) OVER (PARTITION BY device_id ORDER BY payload_ms) AS gap FROM timed_readings)
)
GROUP BY device_id, session
HAVING max(payload_ms) + 30000 <= max(final_clock_ms)
