SELECT event_time::DATE AS event_date, measure, count(*) AS row_count,
    count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_values,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM ${measure_values}
GROUP BY ALL
