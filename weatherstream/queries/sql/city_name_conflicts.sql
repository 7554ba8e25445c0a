SELECT city, country, folded_name,
    count(*) OVER (PARTITION BY city) - 1 AS namesakes,
    count(*) OVER (PARTITION BY folded_name, country) - 1 AS variants,
    count(*) OVER (PARTITION BY folded_name) AS group_size
FROM (SELECT *, nfc_normalize(lower(trim(city, ' '))) AS folded_name FROM cities)
QUALIFY group_size > 1
