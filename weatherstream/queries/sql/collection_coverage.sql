WITH seen AS (
    SELECT city, time_bucket(INTERVAL 15 MINUTE, utc_time) AS slot FROM ${labelled_readings}
    WHERE city IS NOT NULL AND utc_time IS NOT NULL
), schedule AS (
    SELECT day + to_minutes(15 * unnest(range(96))) AS slot
    FROM (SELECT DISTINCT slot::DATE::TIMESTAMP AS day FROM seen)
), arrivals AS (
    SELECT min(slot) AS since FROM seen GROUP BY city
), counted AS (
    SELECT slot, count(city) AS row_count, count(DISTINCT city) AS reporting,
        (SELECT count(*) FROM arrivals WHERE since <= slot) AS known
    FROM schedule LEFT JOIN seen USING (slot) GROUP BY slot
)
SELECT *, known - reporting AS missing FROM counted
