-- Each city's answer per run, with its landing key and its name added to the document.
SELECT run_at, city, country, request_id, 'landing/' || city || '/' || file_name AS object_key,
    regexp_replace(body_text, '\}\s*$', ',') || '"city":' || to_json(city) || '}' AS body_text
FROM cities JOIN ${answers} USING (lat, lng)
