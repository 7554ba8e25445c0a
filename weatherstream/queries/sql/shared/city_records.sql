-- The record lines of the city files, read one character at a time.
WITH RECURSIVE scan(file_id, line_no, line_text, rest, state, field, fields) AS (
    SELECT file_id, line_no, line_text, line_text || ',', 'start', '', []::VARCHAR[]
    FROM city_file_lines WHERE line_no <> 1 AND line_text <> ''
    UNION ALL
    SELECT file_id, line_no, line_text, rest[2:],
        CASE
            WHEN state = 'quoted' THEN if(rest[1] = '"', 'closed', 'quoted')
            WHEN rest[1] = ',' THEN 'start'
            WHEN state = 'plain' THEN 'plain'
            WHEN rest[1] = '"' THEN 'quoted'
            ELSE if(state = 'start', 'plain', 'broken')
        END AS after,
        CASE
            WHEN after = 'start' OR (state = 'start' AND after = 'quoted') THEN ''
            ELSE if(after = 'closed', field, field || rest[1])
        END,
        if(after = 'start', list_append(fields, nullif(field, '')), fields)
    FROM scan WHERE rest <> '' AND state <> 'broken'
)
SELECT file_id, line_no, line_text,
    fields[1] AS city,
    try_cast(regexp_extract(fields[2], '^[+-]?\d+(\.\d+)?$') AS DECIMAL(9, 6)) AS lat,
    try_cast(regexp_extract(fields[3], '^[+-]?\d+(\.\d+)?$') AS DECIMAL(9, 6)) AS lng,
    fields[4] AS country, fields[5] AS iso2, fields[6] AS admin_name, fields[7] AS capital,
    try_cast(regexp_extract(fields[8], '^[+-]?\d+$') AS BIGINT) AS population,
    try_cast(regexp_extract(fields[9], '^[+-]?\d+$') AS BIGINT) AS population_proper,
    CASE
        WHEN state <> 'start' OR len(fields) <> 9 THEN 'field_count'
        WHEN city IS NULL OR country IS NULL THEN 'missing_key'
        WHEN list_count(fields[2:3] || fields[8:9])
            > list_count([lat, lng]) + list_count([population, population_proper]) THEN 'bad_number'
        WHEN len(city) > 100 OR len(admin_name) > 100 OR len(country) > 50
            OR len(capital) > 20 OR len(iso2) > 2 THEN 'too_long'
    END AS reason
FROM scan WHERE rest = '' OR state = 'broken'
