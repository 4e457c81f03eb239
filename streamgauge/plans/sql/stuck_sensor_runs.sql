-- uses: archive
SELECT first(reading_id ORDER BY time_ms, reading_id) AS first_reading_id, device_id, min(time_ms) AS first_ms, max(time_ms) AS last_ms,
       count(*) AS reading_count, temperature, humidity
FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY time_ms, reading_id)
              - row_number() OVER (PARTITION BY device_id, temperature, humidity ORDER BY time_ms, reading_id) AS run
    FROM (SELECT DISTINCT * FROM archive WHERE is_finite)
)
GROUP BY device_id, temperature, humidity, run
HAVING count(*) >= 5
