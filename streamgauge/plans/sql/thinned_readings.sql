-- uses: archive
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY device_id, window_start_ms ORDER BY reading_id) AS place
    FROM (
        SELECT DISTINCT reading_id, device_id, time_ms - (time_ms % 3600000 + 3600000) % 3600000 AS window_start_ms,
                        temperature, humidity
        FROM archive
        WHERE is_finite
    )
), covered AS (
    SELECT device_id, window_start_ms, place, {id: reading_id, temperature: temperature, humidity: humidity} AS kept
    FROM numbered
    WHERE place = 1
    UNION ALL
    SELECT next.device_id, next.window_start_ms, next.place,
           if(abs(next.temperature - kept.temperature) > 0.5 OR abs(next.humidity - kept.humidity) > 2.0,
              {id: next.reading_id, temperature: next.temperature, humidity: next.humidity}, kept)
    FROM covered JOIN numbered AS next
      ON next.device_id = covered.device_id AND next.window_start_ms = covered.window_start_ms AND next.place = covered.place + 1
)
SELECT kept.id AS reading_id, device_id, window_start_ms, kept.temperature, kept.humidity, count(*) AS covered_count
FROM covered
GROUP BY ALL
