SELECT * EXCLUDE (line_text, reason) FROM ${city_records} WHERE reason IS NULL
