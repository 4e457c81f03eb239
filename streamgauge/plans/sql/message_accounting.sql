-- uses: timed_readings
SELECT message.msg_partition, count(*) AS message_count,
       count(*) FILTER (reading.arrival IS NULL) AS rejected_count,
       count(*) FILTER (is_late) AS late_count,
       count(*) FILTER (NOT is_late AND window_end_ms <= final_clock_ms) AS emitted_count,
       count(*) FILTER (NOT is_late AND window_end_ms > final_clock_ms) AS open_count
FROM decoded_messages AS message LEFT JOIN timed_readings AS reading USING (arrival)
GROUP BY message.msg_partition
