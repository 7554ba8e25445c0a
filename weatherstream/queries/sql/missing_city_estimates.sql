WITH usable AS (
    SELECT *, utc_time AS utc_hour FROM ${labelled_readings}
    WHERE located AND celsius IS NOT NULL AND utc_time = date_trunc('hour', utc_time)
), measured AS (
    SELECT latitude, longitude, utc_hour, arg_max(celsius, id) AS celsius FROM usable GROUP BY ALL
), near AS (
    SELECT city, country, utc_hour, celsius, 1 / greatest(${metres} / 1000, 1) ^ 2 AS weight
    FROM ${located_cities} JOIN measured ON ${metres} <= 50000
)
SELECT city, country, utc_hour,
    count(*) AS sources, sum(weight * celsius) / sum(weight) AS estimated_temp
FROM near ANTI JOIN usable USING (city, utc_hour)
GROUP BY ALL
