SELECT city, event_time,
    avg(temperature_2m) OVER last_hour AS temp_1h,
    min(temperature_2m) OVER last_day AS min_temp_24h,
    max(temperature_2m) OVER last_day AS max_temp_24h,
    sum(precipitation) OVER last_day AS precipitation_24h,
    pressure_msl - max(pressure_msl) OVER three_hours_ago AS pressure_change_3h
FROM ${per_local_time}
WINDOW series AS (PARTITION BY city ORDER BY event_time),
    last_hour AS (series RANGE INTERVAL '00:59:59.999999' PRECEDING),
    last_day AS (series RANGE INTERVAL '23:59:59.999999' PRECEDING),
    three_hours_ago AS (
        series RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND INTERVAL 3 HOUR PRECEDING
    )
