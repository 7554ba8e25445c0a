WITH per_measure AS (
    SELECT city, latitude, longitude, event_time, utc_offset_seconds, measure,
        count(*) AS copies, min(id) AS first_id, max(id) AS last_id
    FROM ${measure_values}
    WHERE city IS NOT NULL AND event_time IS NOT NULL
        AND latitude + longitude + utc_offset_seconds IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT value) + bool_or(value IS NULL)::INT > 1
)
SELECT * EXCLUDE (measure), string_agg(measure, ',' ORDER BY measure) AS changed_measures
FROM per_measure
GROUP BY ALL
