SELECT city, date_trunc('hour', event_time) AS hour_start,
    count(*) AS readings, count(offset_no) AS new_readings,
    avg(temperature_2m) AS avg_temp, min(temperature_2m) AS min_temp,
    max(temperature_2m) AS max_temp, sum(precipitation) AS precipitation_sum
FROM (FROM weather_readings UNION ALL BY NAME FROM ${storable_messages})
WHERE city IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
