WITH scores AS (
    SELECT city, event_time::DATE AS event_date, max(celsius) AS hottest, min(celsius) AS coldest,
        round(sum(precipitation) FILTER (precipitation > 0), 3) AS wettest,
        max(wind_gusts_10m) FILTER (wind_speed_unit = 'km/h') AS windiest
    FROM ${per_local_time} GROUP BY ALL
)
SELECT event_date, category,
    row_number() OVER (
        PARTITION BY event_date, category ORDER BY if(category = 'coldest', score, -score), city
    )::INT AS place,
    city, score
FROM scores UNPIVOT (score FOR category IN (hottest, coldest, wettest, windiest))
QUALIFY place <= 10
