WITH hours AS (
    SELECT DISTINCT date_trunc('hour', event_time) + to_hours(unnest(range(26))) AS as_of
    FROM (SELECT DISTINCT event_time FROM weather_readings)
)
SELECT as_of, condition_label, count(*) AS readings,
    readings / sum(readings) OVER (PARTITION BY as_of) AS share
FROM hours JOIN ${labelled_readings} ON event_time BETWEEN as_of - INTERVAL 24 HOUR AND as_of
GROUP BY as_of, condition_label
