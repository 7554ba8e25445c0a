-- WMO weather codes by the label that the conditions pie gives them.
CASE
    WHEN weathercode = 0 THEN 'Clear Sky'
    WHEN weathercode BETWEEN 1 AND 3 THEN 'Partly Cloudy'
    WHEN weathercode IN (45, 48) THEN 'Foggy'
    WHEN weathercode BETWEEN 51 AND 67 THEN 'Rainy'
    WHEN weathercode BETWEEN 71 AND 77 THEN 'Snowy'
    WHEN weathercode BETWEEN 80 AND 99 THEN 'Stormy'
    ELSE 'Other'
END
