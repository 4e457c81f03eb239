count(*) AS reading_count,
list(temperature ORDER BY arrival DESC) AS temperature_list,
list(humidity ORDER BY arrival DESC) AS humidity_list
