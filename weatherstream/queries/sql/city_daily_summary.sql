SELECT city, event_time::DATE AS event_date, count(*) AS readings,
    min(temperature_2m) AS min_temp, max(temperature_2m) AS max_temp,
    avg(temperature_2m) AS avg_temp,
    first(event_time ORDER BY temperature_2m DESC, event_time)
        FILTER (temperature_2m IS NOT NULL) AS max_temp_time,
    sum(precipitation) AS precipitation_sum, max(wind_gusts_10m) AS max_gust,
    first(condition_label ORDER BY frequency DESC, condition_label) AS main_condition
FROM (
    SELECT *, count(*) OVER (PARTITION BY city, event_time::DATE, condition_label) AS frequency
    FROM ${per_local_time}
)
GROUP BY ALL
