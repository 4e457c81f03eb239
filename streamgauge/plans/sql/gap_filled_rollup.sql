-- uses: archive
WITH windows AS (SELECT device_id, window_start_ms, @count_and_means FROM archive WHERE is_finite GROUP BY ALL),
neighbours AS (
    SELECT *, lead(window_start_ms) OVER later - window_start_ms AS gap,
           lead(avg_temperature) OVER later AS next_temperature, lead(avg_humidity) OVER later AS next_humidity
    FROM windows
    WINDOW later AS (PARTITION BY device_id ORDER BY window_start_ms)
)
SELECT * FROM windows
UNION ALL
SELECT device_id, window_start_ms + shift, 0,
       avg_temperature + (next_temperature - avg_temperature) * shift / gap, avg_humidity + (next_humidity - avg_humidity) * shift / gap
FROM (SELECT *, unnest(range(10000, gap, 10000)) AS shift FROM neighbours WHERE gap <= 300000)
