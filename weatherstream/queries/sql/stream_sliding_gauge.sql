WITH measured AS (
    SELECT utc_time, temperature_2m FROM ${topic_readings} WHERE temperature_2m IS NOT NULL
), ends AS (
    SELECT DISTINCT
        time_bucket(INTERVAL 15 MINUTE, utc_time) + to_minutes(15 * unnest(range(5))) AS window_end
    FROM measured
), windows AS (
    SELECT window_end, count(*) AS readings, avg(temperature_2m) AS avg_temp,
        round(avg_temp, 6) AS degrees
    FROM ends JOIN measured ON utc_time > window_end - INTERVAL 1 HOUR AND utc_time <= window_end
    GROUP BY window_end
)
SELECT window_end, readings, avg_temp, ${band} AS band FROM windows
