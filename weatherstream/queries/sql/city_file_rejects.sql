SELECT file_id, line_no, reason, line_text FROM ${city_records} WHERE reason IS NOT NULL
