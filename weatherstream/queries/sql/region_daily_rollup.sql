SELECT event_time::DATE AS event_date,
    ['region', 'country', NULL, 'all'][grouping(country, admin_name) + 1] AS area_level,
    country, admin_name, count(DISTINCT (city, country)) AS city_rows, count(*) AS readings,
    avg(temperature_2m) AS avg_temp, max(precipitation) AS max_precipitation
FROM ${per_city_row}
GROUP BY event_date, ROLLUP (country, admin_name)
