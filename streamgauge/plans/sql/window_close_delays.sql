-- uses: timed_readings
SELECT reading.window_start_ms, closer.msg_offset AS closing_offset, closer.msg_partition AS closing_partition,
       closer.record_ms - reading.window_end_ms AS delay_ms,
       count(*) FILTER (reading.arrival < closer.arrival) AS on_time_readings,
       count(*) FILTER (reading.arrival > closer.arrival) AS late_readings
FROM timed_readings AS reading
ASOF JOIN (SELECT * FROM timed_readings WHERE clock_ms IS NULL OR payload_ms > clock_ms) AS closer
    ON reading.window_end_ms <= closer.payload_ms
GROUP BY ALL
