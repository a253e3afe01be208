SELECT worker, event_type, error_type, count(*) AS errors, count(DISTINCT msg_id) AS messages
FROM {{ordered_attempts}}
WHERE failed
GROUP BY ALL
