SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS time,
    avg(temperature_2m) AS temp, sum(precipitation) AS rain_intensity
FROM weather_readings
GROUP BY ALL
ORDER BY time DESC NULLS FIRST
