SELECT user_id, epoch_ms(date_trunc('day', ts)) AS window_start_ms, count(*) AS event_count,
       list(number ORDER BY event_id DESC, number DESC) AS value_list,
       list_reduce(list(number ORDER BY event_id DESC, number DESC), lambda a, b: a + b) / count(*) AS avg_value
FROM (SELECT *, coalesce(value, 0) AS number FROM events WHERE ts IS NOT NULL)
GROUP BY user_id, window_start_ms
