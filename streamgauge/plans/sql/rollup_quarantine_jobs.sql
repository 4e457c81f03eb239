-- uses: timed_readings, untimed_readings, first_half
WITH stop AS (
    SELECT max(msg_offset) AS last_offset, max(record_ms) - 5000 AS record_clock_ms FROM first_half
), readings AS (
    SELECT 'record_time' AS job, *, record_clock_ms AS clock_at_stop_ms FROM untimed_readings, stop
    UNION ALL
    SELECT 'payload_time', *, max(payload_ms) FILTER (msg_offset <= last_offset) OVER () FROM timed_readings, stop
), rollups AS (
    SELECT job, if(window_end_ms <= clock_at_stop_ms, 1, 2) AS run_no, device_id, @count_and_lists
    FROM readings
    WHERE window_end_ms <= final_clock_ms AND (msg_offset <= last_offset OR run_no = 2)
    GROUP BY job, run_no, device_id, window_start_ms
), rejects AS (
    SELECT 'record_time' AS job, untimed_reason AS reason, * FROM decoded_messages
    UNION ALL
    SELECT 'payload_time', timed_reason, * FROM decoded_messages
)
SELECT job, run_no, @rollup_line AS line FROM rollups
UNION ALL BY NAME
SELECT job, if(msg_offset <= last_offset, 1, 2) AS run_no, msg_offset, msg_partition, reason, msg_value AS raw_value
FROM rejects, stop
WHERE reason IS NOT NULL
