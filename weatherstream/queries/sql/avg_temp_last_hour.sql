SELECT avg(temperature_2m) FILTER (event_time > TIMESTAMP '2025-10-26 11:00:00') AS avg_temp
FROM weather_readings
