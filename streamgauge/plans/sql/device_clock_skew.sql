-- uses: timed_readings
SELECT device_id, count(*) AS reading_count, min(skew) AS min_skew_ms,
       list(skew ORDER BY skew)[(count(*) + 1) // 2] AS median_skew_ms, max(skew) AS max_skew_ms,
       count(*) FILTER (payload_ms < previous_ms) AS backward_steps
FROM (
    SELECT *, payload_ms - record_ms AS skew, lag(payload_ms) OVER (PARTITION BY device_id ORDER BY arrival) AS previous_ms
    FROM timed_readings
)
GROUP BY device_id
