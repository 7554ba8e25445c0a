SELECT country, date_trunc('hour', event_time) AS hour_start, count(*) AS readings,
    count(*) FILTER (precipitation > 0) AS wet_readings, avg(temperature_2m) AS avg_temp
FROM (
    SELECT * FROM ${topic_readings} sent
    LEFT JOIN ${located_cities} listed
        ON sent.city = listed.city AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY partition_no, offset_no ORDER BY ${metres}, country) = 1
)
GROUP BY ALL
