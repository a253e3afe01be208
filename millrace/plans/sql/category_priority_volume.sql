SELECT category, priority, count(*) AS events, coalesce(sum(length(data)), 0)::BIGINT AS total_size
FROM {{routed_messages}}
WHERE outcome = 'success'
GROUP BY ALL
