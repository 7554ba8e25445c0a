SELECT country, hour_start, sum(population)::BIGINT AS people,
    sum(if(wet, population, 0))::BIGINT AS people_wet,
    sum(mean * population) / sum(population) FILTER (mean IS NOT NULL) AS weighted_temp
FROM (
    SELECT city, country, population, date_trunc('hour', event_time) AS hour_start,
        avg(celsius) AS mean, bool_or(precipitation > 0) AS wet
    FROM ${per_city_row} WHERE population > 0 GROUP BY ALL
)
GROUP BY ALL
