count(*) AS reading_count, avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity
