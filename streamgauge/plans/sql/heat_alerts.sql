-- uses: closed_rollups
SELECT device_id, min(window_start_ms) AS start_ms, max(window_start_ms) + 10000 AS end_ms, count(*) AS window_count,
       sum(reading_count)::BIGINT AS reading_count, max(list_max(temperature_list)) AS peak_temperature
FROM (
    SELECT *, window_start_ms - 10000 * row_number() OVER (PARTITION BY device_id ORDER BY window_start_ms) AS stretch
    FROM closed_rollups
    WHERE list_min(temperature_list) >= 30
)
GROUP BY device_id, stretch
HAVING count(*) >= 3
