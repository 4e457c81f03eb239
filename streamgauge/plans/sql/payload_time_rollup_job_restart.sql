-- uses: timed_readings, first_half
SELECT device_id, window_start_ms, if(closed_by_first_run, 1, 2) AS run_no, @count_and_lists, @list_averages
FROM (
    SELECT *, coalesce(window_end_ms <= max(payload_ms) FILTER (in_first_run) OVER (), false) AS closed_by_first_run
    FROM (SELECT *, msg_offset <= (SELECT max(msg_offset) FROM first_half) AS in_first_run FROM timed_readings)
)
WHERE window_end_ms <= final_clock_ms AND (in_first_run OR NOT closed_by_first_run)
GROUP BY device_id, window_start_ms, closed_by_first_run
