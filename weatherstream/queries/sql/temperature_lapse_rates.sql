SELECT event_time::DATE AS event_date,
    floor(latitude / 5)::INT AS area_y, floor(longitude / 5)::INT AS area_x, count(*) AS readings,
    regr_slope(celsius, elevation / 1000) AS lapse_per_km,
    regr_intercept(celsius, elevation / 1000) AS sea_level_temp,
    if(count(DISTINCT celsius) > 1, regr_r2(celsius, elevation / 1000), NULL) AS r_squared
FROM ${per_local_time}
WHERE celsius IS NOT NULL AND elevation IS NOT NULL AND located
GROUP BY ALL
HAVING count(DISTINCT elevation) >= 3
