SELECT utc_hour, count(*) AS city_names, avg(mean) AS temp, avg(total) AS rain_per_city
FROM (
    SELECT city, date_trunc('hour', utc_time) AS utc_hour,
        avg(temperature_2m) AS mean, sum(precipitation) AS total
    FROM ${per_utc_time} GROUP BY ALL
)
GROUP BY ALL
