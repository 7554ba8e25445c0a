WITH wet AS (
    SELECT city, utc_time, max(precipitation) AS amount,
        utc_time - lag(utc_time) OVER (PARTITION BY city ORDER BY utc_time) AS pause
    FROM ${topic_readings}
    WHERE city IS NOT NULL AND utc_time IS NOT NULL AND precipitation > 0
    GROUP BY city, utc_time
), numbered AS (
    SELECT *, sum(if(pause <= INTERVAL 30 MINUTE, 0, 1))
        OVER (PARTITION BY city ORDER BY utc_time) AS event_no
    FROM wet
)
SELECT city, min(utc_time) AS first_time, max(utc_time) AS last_time, count(*) AS readings,
    sum(amount) AS precipitation_sum, max(amount) AS peak
FROM numbered
GROUP BY city, event_no
