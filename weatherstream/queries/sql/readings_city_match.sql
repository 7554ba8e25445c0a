WITH best AS (
    SELECT id, city, country, admin_name, population,
        count(country) OVER (PARTITION BY id) AS candidates,
        if(located AND abs(lat) <= 90 AND abs(lng) <= 180, ${metres}, NULL) AS distance
    FROM ${labelled_readings} LEFT JOIN cities USING (city)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance NULLS LAST, country) = 1
)
SELECT id, city,
    CASE
        WHEN candidates = 0 THEN 'unknown'
        WHEN candidates = 1 THEN 'only'
        ELSE if(distance IS NULL, 'ambiguous', 'nearest')
    END AS match_kind,
    if(match_kind = 'ambiguous', NULL, country) AS country,
    if(match_kind = 'ambiguous', NULL, admin_name) AS admin_name,
    if(match_kind = 'ambiguous', NULL, population) AS population
FROM best
