WITH known AS (
    SELECT city, utc_time, celsius FROM ${per_utc_time} WHERE celsius IS NOT NULL
), slots AS (
    SELECT DISTINCT city,
        time_bucket(INTERVAL 15 MINUTE, utc_time) + to_minutes(15 * unnest(range(14))) AS slot
    FROM known
)
SELECT slots.city, slot,
    a.celsius + if(a.utc_time = slot, 0,
        (b.celsius - a.celsius) * epoch(slot - a.utc_time) / epoch(b.utc_time - a.utc_time)
    ) AS temperature,
    a.utc_time <> slot AS filled
FROM slots
ASOF JOIN known a ON a.city = slots.city AND slot >= a.utc_time
ASOF JOIN known b ON b.city = slots.city AND slot <= b.utc_time
WHERE b.utc_time - a.utc_time <= INTERVAL 3 HOUR
