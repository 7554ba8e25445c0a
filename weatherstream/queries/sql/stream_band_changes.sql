WITH accepted AS (
    SELECT *, ${band} AS band
    FROM (SELECT *, temperature_2m AS degrees FROM ${topic_readings})
    WHERE city IS NOT NULL AND band IS NOT NULL AND utc_time <= sent_at
    QUALIFY coalesce(utc_time > max(utc_time) OVER (
        PARTITION BY partition_no, city ORDER BY offset_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT partition_no, offset_no, city, utc_time, temperature_2m,
    lag(band) OVER (PARTITION BY partition_no, city ORDER BY offset_no) AS old_band,
    band AS new_band
FROM accepted
QUALIFY old_band <> new_band
