-- uses: archive
SELECT *, list_reduce(list(avg_temperature) OVER (PARTITION BY device_id ORDER BY minute_start_ms),
                      lambda smoothed, latest: 0.2 * latest + 0.8 * smoothed) AS smoothed_temperature
FROM (SELECT device_id, minute_start_ms, avg(temperature) AS avg_temperature FROM archive WHERE isfinite(temperature) GROUP BY ALL)
