-- The gauge's range for the column degrees.
CASE
    WHEN degrees < -10 OR degrees > 50 THEN NULL
    WHEN degrees < 15 THEN 'Cold'
    WHEN degrees < 30 THEN 'Moderate'
    WHEN degrees >= 30 THEN 'Hot'
END
