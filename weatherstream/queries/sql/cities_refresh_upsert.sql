WITH newest AS (
    SELECT * EXCLUDE (file_id, line_no, line_text, reason) FROM ${city_records}
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY city, country ORDER BY file_id DESC, line_no) = 1
), compared AS (
    SELECT n.*, c.city IS NULL AS is_new, nullif(concat_ws(',',
        if(n.lat IS DISTINCT FROM c.lat, 'lat', NULL),
        if(n.lng IS DISTINCT FROM c.lng, 'lng', NULL),
        if(n.iso2 IS DISTINCT FROM c.iso2, 'iso2', NULL),
        if(n.admin_name IS DISTINCT FROM c.admin_name, 'admin_name', NULL),
        if(n.capital IS DISTINCT FROM c.capital, 'capital', NULL),
        if(n.population IS DISTINCT FROM c.population, 'population', NULL),
        if(n.population_proper IS DISTINCT FROM c.population_proper, 'population_proper', NULL)
    ), '') AS changed_columns
    FROM newest n LEFT JOIN cities c ON n.city = c.city AND n.country = c.country
)
SELECT * EXCLUDE (is_new, changed_columns),
    if(is_new, 'inserted', if(changed_columns IS NULL, 'unchanged', 'updated')) AS action,
    if(is_new, NULL, changed_columns) AS changed_columns
FROM compared
UNION ALL
SELECT *, 'kept', NULL FROM cities ANTI JOIN newest USING (city, country)
