-- uses: timed_readings
SELECT window_seconds, delay_seconds, late.readings AS late_readings, late.devices AS affected_devices,
       late.readings / (SELECT nullif(count(*), 0) FROM timed_readings) AS late_share
FROM (SELECT window_seconds, unnest([0, 1, 5, 30, 60, 300, 3600]) AS delay_seconds FROM (SELECT unnest([10, 20]) AS window_seconds)),
LATERAL (
    SELECT count(*) AS readings, count(DISTINCT device_id) AS devices
    FROM timed_readings
    WHERE (floor(payload_ms / (1000 * window_seconds)) + 1) * 1000 * window_seconds <= clock_ms - 1000 * delay_seconds
) AS late
