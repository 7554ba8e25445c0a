SELECT cells_per_degree, date_trunc('hour', utc_time) AS utc_hour,
    floor(latitude * cells_per_degree)::INT AS cell_y,
    floor(if(longitude = 180, -180, longitude) * cells_per_degree)::INT AS cell_x,
    count(*) AS readings, avg(celsius) AS avg_temp, max(precipitation) AS max_precipitation
FROM (SELECT *, unnest([1, 2, 4]) AS cells_per_degree FROM ${per_site})
GROUP BY ALL
