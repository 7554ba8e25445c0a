SELECT id, city, event_time, temperature_2m,
    avg(celsius) OVER same_hour AS normal_temp, stddev_samp(celsius) OVER same_hour AS spread,
    (celsius - normal_temp) / nullif(spread, 0) AS z_score
FROM ${per_local_time}
WHERE celsius IS NOT NULL
WINDOW same_hour AS (PARTITION BY city, hour(event_time))
QUALIFY abs(z_score) > 3 AND count(*) OVER same_hour >= 12
    AND count(DISTINCT celsius) OVER same_hour > 1
