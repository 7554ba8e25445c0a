SELECT city, utc_time AS last_before,
    lead(utc_time) OVER (PARTITION BY city ORDER BY utc_time) AS first_after,
    ceil(epoch(first_after - last_before) / 900)::BIGINT - 1 AS missing_runs
FROM ${per_utc_time}
QUALIFY missing_runs > 0
