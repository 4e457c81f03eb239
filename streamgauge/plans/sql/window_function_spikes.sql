-- uses: archive
SELECT reading_id, device_id, window_start_ms, temperature,
       quantile_disc(temperature, 0.5) OVER whole_window AS median_temperature, count(*) OVER whole_window AS reading_count
FROM (
    SELECT DISTINCT reading_id, device_id, time_ms - (time_ms % 20000 + 20000) % 20000 AS window_start_ms, temperature
    FROM archive
    WHERE isfinite(temperature)
)
WINDOW whole_window AS (PARTITION BY device_id, window_start_ms)
QUALIFY reading_count >= 3 AND abs(temperature - median_temperature) > 5
