-- uses: archive
SELECT resolution, device_id, time_ms - (time_ms % size + size) % size AS period_start_ms, @count_and_means,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS resolution, unnest([60000, 3600000, 86400000]) AS size FROM archive WHERE is_finite)
GROUP BY ALL
