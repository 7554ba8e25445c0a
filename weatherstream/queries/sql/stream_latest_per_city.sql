SELECT city, utc_time, event_time, temperature_2m, precipitation, weathercode, wind_speed_10m,
    partition_no, offset_no
FROM ${topic_readings}
WHERE city IS NOT NULL AND utc_time <= sent_at
QUALIFY row_number() OVER (
    PARTITION BY city ORDER BY utc_time DESC, sent_at DESC, partition_no DESC, offset_no DESC
) = 1
