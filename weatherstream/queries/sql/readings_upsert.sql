WITH target AS (
    SELECT * EXCLUDE (id, utc_time, condition_label, celsius, located) FROM ${per_local_time}
), source AS (
    SELECT * EXCLUDE (partition_no, offset_no, sent_at) FROM ${storable_messages}
    WHERE city IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city, event_time ORDER BY sent_at DESC, partition_no DESC, offset_no DESC
    ) = 1
)
SELECT *, 'kept' AS action FROM target ANTI JOIN source USING (city, event_time)
UNION ALL
SELECT *, 'inserted' FROM source ANTI JOIN target USING (city, event_time)
UNION ALL
SELECT *, 'unchanged' FROM (FROM source INTERSECT FROM target)
UNION ALL
SELECT *, 'updated' FROM (FROM source EXCEPT FROM target) SEMI JOIN target USING (city, event_time)
