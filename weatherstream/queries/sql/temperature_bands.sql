SELECT event_time::DATE AS event_date, ${band} AS band,
    count(*) AS readings, count(DISTINCT city) AS city_names
FROM (SELECT *, temperature_2m AS degrees FROM weather_readings)
GROUP BY ALL
