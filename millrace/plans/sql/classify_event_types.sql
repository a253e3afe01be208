SELECT raw_type, event_type, category, priority, count(*) AS messages
FROM {{transformed_messages}}
WHERE raw_type IS NOT NULL
GROUP BY ALL
