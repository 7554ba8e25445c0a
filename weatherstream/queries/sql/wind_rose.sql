SELECT city,
    if(wind_speed_10m < 1, 'Calm',
        ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][(wind_direction_10m + 22) // 45 + 1]
    ) AS sector,
    count(*) AS readings, readings / sum(readings) OVER (PARTITION BY city) AS share,
    avg(wind_speed_10m) AS avg_speed, max(wind_gusts_10m) AS max_gust
FROM ${per_local_time}
WHERE wind_speed_unit = 'km/h' AND wind_speed_10m >= 0 AND wind_direction_10m BETWEEN 0 AND 360
GROUP BY city, sector
