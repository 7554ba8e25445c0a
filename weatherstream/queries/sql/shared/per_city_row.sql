-- The last reading per local time and nearest namesake.
SELECT * FROM (
    SELECT * FROM ${labelled_readings} JOIN ${located_cities} USING (city)
    WHERE located
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ${metres}, country) = 1
)
WHERE event_time IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY city, country, event_time)
