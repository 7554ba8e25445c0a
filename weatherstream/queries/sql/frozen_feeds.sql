WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY utc_time) - row_number() OVER (
        PARTITION BY city, temperature_2m, pressure_msl, wind_speed_10m ORDER BY utc_time
    ) AS stretch
    FROM ${per_utc_time}
)
SELECT city, min(utc_time) AS first_time, max(utc_time) AS last_time, count(*) AS readings,
    temperature_2m, pressure_msl, wind_speed_10m
FROM numbered
WHERE temperature_2m + pressure_msl + wind_speed_10m IS NOT NULL
GROUP BY city, stretch, temperature_2m, pressure_msl, wind_speed_10m
HAVING readings >= 8
