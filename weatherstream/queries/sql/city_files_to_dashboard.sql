WITH documents AS (
    SELECT arg_max(json_merge_patch(body_text, json_object('city', city))::VARCHAR, request_id)
        OVER (PARTITION BY run_at, city, file_name) AS text
    FROM ${loaded_cities} JOIN ${answers} USING (lat, lng)
)
SELECT date_trunc('hour', event_time) AS time, count(*) AS readings,
    avg(temperature_2m) AS temp, sum(precipitation) AS rain_intensity
FROM ${decoded}
WHERE reason IS NULL
GROUP BY ALL
