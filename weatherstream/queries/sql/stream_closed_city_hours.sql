SELECT city, utc_hour, count(*) AS readings,
    avg(temperature_2m) AS avg_temp, sum(precipitation) AS precipitation_sum
FROM (
    SELECT *, date_trunc('hour', utc_time) AS utc_hour FROM ${topic_readings}
    WHERE city IS NOT NULL AND utc_time <= sent_at AND sent_at < utc_hour + INTERVAL 2 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY city, utc_time ORDER BY sent_at DESC, partition_no DESC, offset_no DESC
    ) = 1
)
GROUP BY ALL
