SELECT * FROM cities
UNION ALL
SELECT * EXCLUDE (file_id, line_no, line_text, reason)
FROM ${city_records} ANTI JOIN cities USING (city, country)
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY city, country ORDER BY file_id, line_no) = 1
