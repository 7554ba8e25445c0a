SELECT msg_key, sent_at AS last_seen,
    lead(sent_at) OVER (PARTITION BY msg_key ORDER BY sent_at) AS resumed_at
FROM (SELECT DISTINCT msg_key, sent_at FROM topic_messages WHERE msg_key IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(sent_at) FROM topic_messages)) > sent_at + INTERVAL 1 HOUR
