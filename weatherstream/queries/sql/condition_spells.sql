WITH steps AS (
    SELECT city, utc_time, condition_label,
        lag(condition_label) OVER series = condition_label
            AND utc_time - lag(utc_time) OVER series <= INTERVAL 30 MINUTE AS goes_on
    FROM ${per_utc_time}
    WINDOW series AS (PARTITION BY city ORDER BY utc_time)
), numbered AS (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY city ORDER BY utc_time) AS spell FROM steps
), spells AS (
    SELECT city, min(utc_time) AS first_time, max(utc_time) AS last_time, condition_label,
        count(*) AS readings
    FROM numbered GROUP BY city, spell, condition_label
)
SELECT *,
    if(lead(first_time) OVER series - last_time <= INTERVAL 30 MINUTE,
        lead(condition_label) OVER series, NULL) AS next_label
FROM spells
WINDOW series AS (PARTITION BY city ORDER BY first_time)
