list_reduce(list(temperature ORDER BY arrival DESC), lambda a, b: a + b) / count(*) AS avg_temperature,
list_reduce(list(humidity ORDER BY arrival DESC), lambda a, b: a + b) / count(*) AS avg_humidity
