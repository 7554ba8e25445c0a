WITH pairs AS (
    SELECT a.city, a.country, b.city AS neighbour_city, b.country AS neighbour_country,
        round(${metres})::BIGINT AS distance_m
    FROM (SELECT city, country, lat AS latitude, lng AS longitude FROM ${located_cities}) a
    JOIN ${located_cities} b ON (a.city, a.country) <> (b.city, b.country)
)
SELECT city, country,
    row_number() OVER (
        PARTITION BY city, country ORDER BY distance_m, neighbour_city, neighbour_country
    )::INT AS place,
    neighbour_city, neighbour_country, distance_m
FROM pairs
QUALIFY place <= 5
