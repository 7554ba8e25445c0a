WITH latest AS (
    SELECT * FROM ${labelled_readings}
    WHERE utc_time <= TIMESTAMP '2025-10-26 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY utc_time DESC, id DESC) = 1
)
SELECT city, id AS reading_id, utc_time, temperature_2m,
    date_sub('second', utc_time, TIMESTAMP '2025-10-26 12:00:00') AS age_seconds,
    condition_label, coalesce(age_seconds >= 3600, true) AS stale
FROM (SELECT DISTINCT city FROM cities) LEFT JOIN latest USING (city)
