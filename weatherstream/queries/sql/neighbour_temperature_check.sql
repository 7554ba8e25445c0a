WITH sites AS (
    SELECT id, city, utc_time, latitude, longitude, celsius + 0.0065 * elevation AS sea_level_temp
    FROM ${per_site} WHERE sea_level_temp IS NOT NULL
)
SELECT id, city, utc_time, sea_level_temp,
    median(other_temp) AS neighbour_median, count(*) AS neighbours
FROM sites JOIN sites AS others(other, other_city, utc_time, lat, lng, other_temp) USING (utc_time)
WHERE other <> id AND ${metres} <= 50000
GROUP BY ALL
HAVING neighbours >= 3 AND abs(sea_level_temp - neighbour_median) > 8
