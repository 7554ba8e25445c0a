SELECT date_trunc('hour', event_time) AS time, count(*) AS total_records,
    avg(temperature_2m) AS temp, sum(precipitation) AS rain_intensity
FROM ${topic_readings}
GROUP BY ALL
